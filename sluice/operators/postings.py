"""Job postings: five-token lines, salary normalisation and the salary statistics.

A salary such as ``0.8-1.3万/月`` is read as: optional text without '-' or '/' followed by '-',
the upper number, one unit character, '/', and the period. The amount is carried as exact
decimal yuan per year; 10,000 yuan per month (``wan_per_month``) is derived only for output, so
the threshold test ``> 2`` is an exact decimal comparison and ``24万/年`` is correctly not above it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.barrier import materialize
from sluice.functions.text import split_tokens

POSTING_COLUMNS = ["title", "company", "city", "salary", "posted"]

# Upper bound, unit character and period of a salary token.
SALARY_PATTERN = r"(?s)\A(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)\z"

# Yuan per unit character; any other unit character means 10,000 yuan (万).
UNIT_YUAN = {"千": 1000, "元": 1}
WAN_YUAN = 10000
YEARLY_PERIOD = "年"
MONTHS = 12
YUAN_PER_YEAR_TYPE = "decimal(24,4)"
WAN_PER_MONTH_YUAN_PER_YEAR = 120000
DEFAULT_THRESHOLD = Decimal(2)


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line, tokens, token_count) for every line."""
    tokens = lines.select("line_no", "line", split_tokens("line").alias("tokens"))
    return materialize(tokens.select("line_no", "line", "tokens", F.size("tokens").cast("int").alias("token_count")))


def postings_from_tokens(tokenized: DataFrame) -> DataFrame:
    t = tokenized.filter(F.col("token_count") == 5)
    return t.select("line_no", *[F.get("tokens", i).alias(name) for i, name in enumerate(POSTING_COLUMNS)])


def parse_postings(lines: DataFrame) -> DataFrame:
    """Lines with exactly five tokens, named title, company, city, salary, posted."""
    return postings_from_tokens(tokenized_lines(lines))


def with_salary_columns(rows: DataFrame, salary: str = "salary") -> DataFrame:
    """Add unit, period, yuan_per_year (exact) and wan_per_month; all NULL when the salary does not parse.

    The pattern is matched once per row; the amount is computed from the extracted parts.
    """
    s = F.col(salary)
    parts = F.when(s.rlike(SALARY_PATTERN),
                   F.struct(F.regexp_extract(s, SALARY_PATTERN, 1).alias("number"),
                            F.regexp_extract(s, SALARY_PATTERN, 2).alias("unit"),
                            F.regexp_extract(s, SALARY_PATTERN, 3).alias("period")))
    staged = materialize(rows.select("*", parts.alias("_salary")))
    unit, period = F.col("_salary.unit"), F.col("_salary.period")
    unit_yuan = F.lit(WAN_YUAN)
    for ch, yuan in UNIT_YUAN.items():
        unit_yuan = F.when(unit == ch, F.lit(yuan)).otherwise(unit_yuan)
    months = F.when(period == YEARLY_PERIOD, F.lit(1)).otherwise(F.lit(MONTHS))
    factor = (unit_yuan * months).cast("decimal(6,0)")
    yuan = F.try_multiply(F.col("_salary.number").try_cast("decimal(38,10)"), factor).try_cast(YUAN_PER_YEAR_TYPE)
    with_yuan = staged.select("*", unit.alias("unit"), period.alias("period"), yuan.alias("yuan_per_year")).drop("_salary")
    wan = (F.col("yuan_per_year") / F.lit(WAN_PER_MONTH_YUAN_PER_YEAR).cast("decimal(6,0)")).cast("double")
    return materialize(with_yuan.select("*", wan.alias("wan_per_month")))


def normalize_salaries(postings: DataFrame) -> DataFrame:
    """parse_postings rows with unit, period, yuan_per_year and wan_per_month."""
    return with_salary_columns(postings)


def recover_postings(lines: DataFrame) -> DataFrame:
    """Postings with a usable salary that ``parse_postings`` drops or garbles.

    Read from the end of the line: date, salary (one token or two), city, company; all before is the title. Any Unicode
    white space separates tokens here, U+3000 included.
    """
    def with_yuan(rows: DataFrame, salary: str, name: str) -> DataFrame:
        return (with_salary_columns(rows, salary).withColumnRenamed("yuan_per_year", name)
                .drop("unit", "period", "wan_per_month"))

    plain = split_tokens("line")
    t = lines.select("line_no", F.when(F.size(plain) == 5, F.get(plain, F.lit(3))).alias("_usual"),
                     F.regexp_extract_all("line", F.lit(r"\P{IsWhite_Space}+"), F.lit(0)).alias("t"))
    t = with_yuan(t, "_usual", "_usual_yuan").filter(F.col("_usual_yuan").isNull() & (F.size("t") >= 5))
    n = F.size("t")
    t = t.select("line_no", "t", F.get("t", n - 2).alias("_one"), F.concat(F.get("t", n - 3), F.get("t", n - 2)).alias("_two"))
    t = with_yuan(with_yuan(t, "_one", "_one_yuan"), "_two", "_two_yuan")
    single = F.col("_one_yuan").isNotNull()
    city = n - F.when(single, 3).otherwise(4)
    return (t.select("line_no", F.array_join(F.slice("t", 1, F.greatest(city - 1, F.lit(0))), " ").alias("title"),
                     F.get("t", city - 1).alias("company"), F.get("t", city).alias("city"),
                     F.when(single, F.col("_one")).otherwise(F.col("_two")).alias("salary"), F.get("t", n - 1).alias("posted"),
                     F.coalesce("_one_yuan", "_two_yuan").alias("yuan_per_year"))
            .filter(F.col("yuan_per_year").isNotNull() & (F.col("title") != "")))


def flag_annual(postings: DataFrame) -> DataFrame:
    """is_annual: the salary token contains 年 anywhere, parsed or not."""
    return postings.select("*", F.col("salary").contains(YEARLY_PERIOD).alias("is_annual"))


def filter_high_salary(normalized: DataFrame, threshold: Decimal | float | int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows strictly above ``threshold`` (10,000 yuan per month), compared exactly on yuan per year."""
    limit = Decimal(str(threshold)) * WAN_PER_MONTH_YUAN_PER_YEAR
    return normalized.filter(F.col("yuan_per_year") > F.lit(limit).cast("decimal(38,4)"))


def parsed(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("yuan_per_year").isNotNull())


def _mean_wan():
    """Mean of wan_per_month from the exact yuan sum, so the result does not depend on row order."""
    total = F.sum("yuan_per_year").cast("double")
    return total / (F.count("yuan_per_year") * F.lit(float(WAN_PER_MONTH_YUAN_PER_YEAR)))


def annual_salary_share(flagged: DataFrame) -> DataFrame:
    """postings, annual and their ratio (NULL when there are no postings)."""
    agg = flagged.agg(F.count(F.lit(1)).alias("postings"), F.count_if("is_annual").alias("annual"))
    return agg.withColumn("share", F.try_divide(F.col("annual").cast("double"), F.col("postings").cast("double")))


def city_salary_stats(normalized: DataFrame) -> DataFrame:
    return (parsed(normalized).groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"), _mean_wan().alias("mean_wan_per_month")))


def high_salary_count(normalized: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    return filter_high_salary(normalized, threshold).agg(F.count(F.lit(1)).alias("postings"))


def posting_rejects(lines: DataFrame) -> DataFrame:
    """Lines the salary report cannot use: 'blank', 'token_count' (not five tokens) or 'bad_salary'."""
    return posting_rejects_from_tokens(tokenized_lines(lines))


def posting_rejects_from_tokens(t: DataFrame) -> DataFrame:
    t = with_salary_columns(t.withColumn("salary", F.get("tokens", 3)))
    reason = (F.when(F.col("token_count") == 0, "blank")
              .when(F.col("token_count") != 5, "token_count")
              .when(F.col("yuan_per_year").isNull(), "bad_salary"))
    return (t.select("line_no", "line", "token_count", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def salary_period_mix(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("unit", "period").agg(F.count(F.lit(1)).alias("postings"))


def city_salary_bands(normalized: DataFrame, width: Decimal | float = Decimal("0.5")) -> DataFrame:
    """Postings per (city, band_low), band_low = width * floor(wan_per_month / width), exact."""
    step_yuan = Decimal(str(width)) * WAN_PER_MONTH_YUAN_PER_YEAR
    band = F.floor(F.col("yuan_per_year") / F.lit(step_yuan).cast("decimal(38,4)"))
    low = (band.cast("decimal(20,0)") * F.lit(Decimal(str(width))).cast("decimal(20,4)")).cast("decimal(20,4)")
    return parsed(normalized).groupBy("city", low.alias("band_low")).agg(F.count(F.lit(1)).alias("postings"))


def city_salary_median(normalized: DataFrame, accuracy: int = 10000) -> DataFrame:
    return (parsed(normalized).groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.percentile_approx("wan_per_month", 0.5, accuracy).alias("median_wan_per_month")))


def annual_share_by_city(flagged: DataFrame) -> DataFrame:
    return (flagged.groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"), F.count_if("is_annual").alias("annual"))
            .withColumn("share", F.col("annual") / F.col("postings")))


def city_high_salary_share(normalized: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    limit = F.lit(Decimal(str(threshold)) * WAN_PER_MONTH_YUAN_PER_YEAR).cast("decimal(38,4)")
    return (parsed(normalized).groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("yuan_per_year") > limit).alias("high"))
            .withColumn("share", F.col("high") / F.col("postings")))


def top_cities_by_postings(stats: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("postings"), F.asc("city")]
    top = stats.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "city", "postings", "mean_wan_per_month")


def postings_by_date(normalized: DataFrame) -> DataFrame:
    return (normalized.groupBy("posted")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("yuan_per_year").alias("parsed"),
                 _mean_wan().alias("mean_wan_per_month")))


def company_posting_counts(normalized: DataFrame) -> DataFrame:
    return (normalized.groupBy("company")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.sort_array(F.collect_set("city")).alias("cities"),
                 (F.max("yuan_per_year") / F.lit(WAN_PER_MONTH_YUAN_PER_YEAR)).cast("double").alias("max_wan_per_month")))


def title_salary_stats(normalized: DataFrame) -> DataFrame:
    return (parsed(normalized).groupBy("title")
            .agg(F.count(F.lit(1)).alias("postings"), _mean_wan().alias("mean_wan_per_month"),
                 (F.max("yuan_per_year") / F.lit(WAN_PER_MONTH_YUAN_PER_YEAR)).cast("double").alias("max_wan_per_month")))


def distinct_companies_per_city(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (postings.groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"), F.approx_count_distinct("company", rsd).alias("companies")))


def city_group_salary_stats(normalized: DataFrame) -> DataFrame:
    """Parsed postings and mean salary per base city, district suffixes (``东岚-南区``) folded in.

    The base city is the city token up to its first '-'; ``districts`` lists the distinct city
    tokens folded into it.
    """
    base = F.substring_index(F.col("city"), "-", 1)
    return (parsed(normalized).groupBy(base.alias("city_group"))
            .agg(F.count(F.lit(1)).alias("postings"), _mean_wan().alias("mean_wan_per_month"),
                 F.sort_array(F.collect_set("city")).alias("districts")))
