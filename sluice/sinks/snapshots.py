"""Tables that are published as a whole, again and again, while others read them.

A table is a few folders that take turns. Each publication writes a whole new version into the folder with the oldest one
and then marks it with an empty file, whose name holds the version's number. Readers take the folder with the highest
number, so they see the old version or the new one, never a part. Storage is that of a few versions, however often the
table is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "_version-"
FOLDERS = 10  # versions kept; a reader may take as long as all but two of them last


def _newest(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Number and folder of the newest complete version."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/turn=*/{MARK}*")
    marks = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    found = [(int(m.getPath().getName()[len(MARK):]), int(m.getPath().getParent().getName()[len("turn="):])) for m in marks]
    return max(found, default=None)


def publish_snapshot(rows: DataFrame, path: str) -> None:
    """Publish `rows` as the table's new content; publishing the same rows again changes nothing for readers.

    There must be one writer at a time. `rows` may be computed from the version before.
    """
    spark = rows.sparkSession
    version, turn = _newest(spark, path) or (0, 0)
    turn = (turn + 1) % FOLDERS
    rows.write.mode("overwrite").parquet(f"{path}/turn={turn}")
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/turn={turn}/{MARK}{version + 1}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version as it is now. Its files stay until as many more versions as there are folders have begun; a
    slower reader fails on a missing file rather than reading other rows."""
    while found := _newest(spark, path):
        rows = spark.read.parquet(f"{path}/turn={found[1]}")  # the files are listed here
        if _newest(spark, path)[0] <= found[0] + 1:  # so the folder wasn't written over meanwhile
            return rows
    raise FileNotFoundError(f"nothing has been published at {path}")
