"""Physical plans keep the properties the jobs are designed for."""

import os

from samples import messages_df
from sluice.operators.recharge import classified_records
from sluice.plans import postings, recharge


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_parse_json_once_and_broadcast_the_dimension(spark, data_root):
    df = recharge.recharge_facts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("from_json") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partial_aggregation_before_shuffle(spark, data_root):
    plan = _plan(postings.city_salary_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_tables_are_read_without_a_shuffle(spark, data_root):
    from sluice.sources.tables import read_table

    assert "Exchange" not in _plan(read_table(spark, os.path.join(data_root, "sf0.001"), "recharge_messages"))


def test_change_log_is_aggregated_once(spark, data_root, scratch):
    """Rows read from the log while a job is built and run: once for what is aggregated, once more for single adds."""
    from sluice.operators import keyed as kv
    from sluice.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    log, requests = read_table(spark, folder, "kv_changes"), read_table(spark, folder, "kv_requests")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    jobs = {"balances": (kv.counter_balances, 2), "scores": (kv.board_scores, 2), "compaction": (kv.compact_change_log, 2),
            "sets": (kv.set_members, 1), "lookups": (lambda c: kv.lookup_attributes(requests, kv.latest_attributes(c)), 1)}
    for name, (job, reads) in jobs.items():
        before = seen.value
        job(log.mapInArrow(counted, log.schema)).collect()
        assert seen.value - before == reads * log.count(), name


def test_records_are_sorted_by_offset_first(spark):
    assert "Sort [kafka_offset" in _plan(classified_records(messages_df(spark)))
