"""Text-line sources: a table of (line_no, line), or raw text files numbered line by line.

``read_text_lines`` numbers the lines of text files without collecting them: each file split
is numbered locally, the split sizes (one row per split) are summed in file order, and the sum of
the earlier splits of the same file is added. Line numbers are 1-based within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join
from sluice.sources.tables import read_table


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every line of a landed line table, verbatim: blank and whitespace-only lines are kept."""
    return read_table(spark, folder, name).select("line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) for every line of the text file(s) at ``path``, lines kept verbatim."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line")))
    splits = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_first", "_n",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (lookup_join(raw, offsets, ["file", "_block"], "inner", weight="_n")
            .select("file", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "line"))
