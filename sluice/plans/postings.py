"""Salary report jobs over a folder holding the ``posting_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import postings as po
from sluice.sources.lines import read_line_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, "posting_lines")


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return po.normalize_salaries(po.parse_postings(lines(spark, folder)))


def read_lines(spark, folder):
    """Every posting line verbatim with its line number."""
    return lines(spark, folder)


def parse_postings(spark, folder):
    """Posting lines with exactly five tokens, split into named fields."""
    return po.parse_postings(lines(spark, folder))


def normalize_salaries(spark, folder):
    """Each posting's top salary as exact yuan per year and 10,000 yuan per month."""
    return normalized(spark, folder).select("line_no", "city", "salary", "unit", "period", "yuan_per_year",
                                            "wan_per_month")


def flag_annual(spark, folder):
    """Whether each posting states its salary per year."""
    return po.flag_annual(po.parse_postings(lines(spark, folder))).select("line_no", "is_annual")


def filter_high_salary(spark, folder, threshold=po.DEFAULT_THRESHOLD):
    """Postings whose top salary is strictly above the threshold."""
    return po.filter_high_salary(normalize_salaries(spark, folder), threshold)


def annual_salary_share(spark, folder):
    """Share of five-token postings with an annual salary."""
    return po.annual_salary_share(po.flag_annual(po.parse_postings(lines(spark, folder))))


def city_salary_stats(spark, folder):
    """Parsed postings and mean salary per city."""
    return po.city_salary_stats(normalized(spark, folder))


def high_salary_count(spark, folder, threshold=po.DEFAULT_THRESHOLD):
    """Number of postings above the salary threshold."""
    return po.high_salary_count(normalized(spark, folder), threshold)


def posting_rejects(spark, folder):
    """Lines the salary report cannot use, with a reason."""
    return po.posting_rejects(lines(spark, folder))


def recover_postings(spark, folder):
    """Postings that state a usable salary but don't have five plain tokens."""
    return po.recover_postings(lines(spark, folder))


def salary_period_mix(spark, folder):
    """Postings per salary unit and period, unparsed ones included."""
    return po.salary_period_mix(normalized(spark, folder))


def city_salary_bands(spark, folder):
    """Postings per city and salary band."""
    return po.city_salary_bands(normalized(spark, folder))


def city_salary_median(spark, folder):
    """Approximate median salary per city."""
    return po.city_salary_median(normalized(spark, folder))


def annual_share_by_city(spark, folder):
    """Share of postings with an annual salary per city."""
    return po.annual_share_by_city(po.flag_annual(po.parse_postings(lines(spark, folder))))


def city_high_salary_share(spark, folder):
    """Postings above the threshold and their share per city."""
    return po.city_high_salary_share(normalized(spark, folder))


def top_cities_by_postings(spark, folder, n: int = 10):
    """The n cities with the most parsed postings and their mean salary."""
    return po.top_cities_by_postings(po.city_salary_stats(normalized(spark, folder)), n)


def postings_by_date(spark, folder):
    """Postings, parsed postings and mean salary per posting date."""
    return po.postings_by_date(normalized(spark, folder))


def company_posting_counts(spark, folder):
    """Postings, cities and highest salary per company."""
    return po.company_posting_counts(normalized(spark, folder))


def title_salary_stats(spark, folder):
    """Mean and highest salary per job title."""
    return po.title_salary_stats(normalized(spark, folder))


def distinct_companies_per_city(spark, folder):
    """Postings and an estimate of distinct companies per city."""
    return po.distinct_companies_per_city(po.parse_postings(lines(spark, folder)))


def city_group_salary_stats(spark, folder):
    """Parsed postings and mean salary per base city, with district-suffixed cities folded in."""
    return po.city_group_salary_stats(normalized(spark, folder))
