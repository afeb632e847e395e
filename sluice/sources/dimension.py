"""The region dimension: a text file of ``code name`` lines turned into a code-to-name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import is_blank, word_tokens

UNKNOWN_PROVINCE = "UnknowCity"


def dimension_tokens(lines: DataFrame) -> DataFrame:
    """(line_no, line, tokens) with tokens the runs of non-whitespace characters of each line."""
    return lines.select("line_no", "line", word_tokens("line").alias("tokens"))


def dimension_rejects(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two tokens, kept with their line_no and a reason."""
    t = dimension_tokens(lines)
    return (t.filter(F.size("tokens") < 2)
            .select("line_no", "line", F.size("tokens").alias("token_count"),
                    F.when(is_blank("line"), F.lit("blank")).otherwise(F.lit("too_few_tokens")).alias("reason")))


def dimension_entries(lines: DataFrame) -> DataFrame:
    """(code, name, line_no) for every line with at least two tokens; further tokens are ignored."""
    t = dimension_tokens(lines)
    return (t.filter(F.size("tokens") >= 2)
            .select(F.get("tokens", 0).alias("code"), F.get("tokens", 1).alias("name"), "line_no"))


def load_dimension(lines: DataFrame) -> DataFrame:
    """One row per distinct code: the name on the code's highest line_no (the later line wins)."""
    latest = F.max_by(F.struct("name", "line_no"), "line_no")
    return (dimension_entries(lines).groupBy("code").agg(latest.alias("w"))
            .select("code", "w.name", "w.line_no"))


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Codes defined on two or more lines, with every name in line order and the winning name."""
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "name"))), lambda x: x["name"])
    return (dimension_entries(lines).groupBy("code")
            .agg(F.count(F.lit(1)).alias("lines"), ordered.alias("names"),
                 F.max_by("name", "line_no").alias("current_name"))
            .filter(F.col("lines") >= 2))


