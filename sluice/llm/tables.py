"""Reading the corpus tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written as Parquet below `spark.checkpoint.dir` and read again.

    This cuts the lineage: whatever is lost later, the rows are read again rather than computed again, and every
    use of the table sees the same rows.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
