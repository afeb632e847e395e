"""Skew-safe join, top-k and ranking helpers against brute force, on a made-up skewed table."""

from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join


def _skewed(spark):
    # Group "hot" holds about half the rows; scores repeat so the member tie-break matters.
    rows = [("hot" if i % 2 == 0 else f"g{i % 7}", f"m{i:05d}", (i * 37) % 101) for i in range(3000)]
    return spark.createDataFrame(rows, "grp string, member string, score int"), rows


def test_salted_join_equals_broadcast_join(spark):
    df, _ = _skewed(spark)
    lookup = spark.createDataFrame([("hot", "H"), ("g1", "one"), ("g3", "three")], "grp string, label string")
    small = sorted(tuple(r) for r in lookup_join(df, lookup, ["grp"], "left").collect())
    salted = sorted(tuple(r) for r in lookup_join(df, lookup, ["grp"], "left", max_broadcast_rows=0, salt_buckets=5).collect())
    assert small == salted and len(small) == 3000


def test_weighted_salted_join_equals_broadcast_join(spark):
    df, rows = _skewed(spark)
    counts = {}
    for grp, _, _ in rows:
        counts[grp] = counts.get(grp, 0) + 1
    # Lookup rows carry each group's probe row count; "g3" has no lookup row.
    lookup = spark.createDataFrame([(g, g.upper(), n) for g, n in counts.items() if g != "g3"],
                                   "grp string, label string, n long")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = sorted(tuple(r) for r in lookup_join(df, lookup, ["grp"], how).collect())
        # Only "hot" (1500 rows) is above 300 rows per bucket, so only it is split, five ways.
        split = sorted(tuple(r) for r in lookup_join(df, lookup, ["grp"], how, max_broadcast_rows=1,
                                                     weight="n", rows_per_bucket=300).collect())
        assert plain == split, how
    # A hot list too long to broadcast falls back to salting every key.
    fallback = lookup_join(df, lookup, ["grp"], "left", max_broadcast_rows=0, weight="n", rows_per_bucket=1)
    assert sorted(tuple(r) for r in fallback.collect()) == sorted(
        tuple(r) for r in lookup_join(df, lookup, ["grp"], "left").collect())


def test_weighted_split_spreads_only_hot_keys(spark):
    df, _ = _skewed(spark)
    lookup = spark.createDataFrame([("hot", "H", 1500), ("g1", "one", 214)], "grp string, label string, n long")
    # Spark would broadcast a lookup this small by itself; the shuffle join is what large lookups get.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(df, lookup, ["grp"], "inner", max_broadcast_rows=1, weight="n", rows_per_bucket=300)
        per_task = (joined.withColumn("task", F.spark_partition_id())
                    .groupBy("grp").agg(F.countDistinct("task").alias("tasks")).collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    tasks = {r.grp: r.tasks for r in per_task}
    assert tasks["g1"] == 1 and tasks["hot"] > 1
