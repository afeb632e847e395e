from decimal import Decimal

from pyspark.sql import functions as F

from samples import DIMENSION_LINES, messages_df, lines_df
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.sources import dimension as dim


def _facts(spark, **kw):
    return rc.recharge_facts(messages_df(spark, **kw), dim.load_dimension(lines_df(spark, DIMENSION_LINES)))


def test_dimension_last_line_wins(spark):
    rows = {r.code: r.name for r in dim.load_dimension(lines_df(spark, DIMENSION_LINES)).collect()}
    assert rows == {"100": "北京", "200": "广东"}


def test_dimension_rejects_short_and_blank_lines(spark):
    lines = lines_df(spark, ["100 北京", "", "   ", "129", "131　紫岩", "  130 镜湖 ", "# code name"])
    rejects = {r.line_no: r.reason for r in dim.dimension_rejects(lines).collect()}
    assert rejects == {2: "blank", 3: "blank", 4: "too_few_tokens", 5: "too_few_tokens"}
    codes = {r.code: r.name for r in dim.load_dimension(lines).collect()}
    assert codes == {"100": "北京", "130": "镜湖", "#": "code"}


def test_latency_and_outcomes(spark):
    facts = _facts(spark).orderBy("kafka_offset").collect()
    assert [r.latency_ms for r in facts] == [1500, 250, 0, 250, 0]
    assert [r.province for r in facts] == ["北京", "北京", "北京", "广东", "UnknowCity"]
    assert facts[4].amount == Decimal("10.500")
    rejects = rc.recharge_rejects(messages_df(spark)).collect()
    assert [(r.kafka_offset, r.reason) for r in rejects] == [(7, "not_json")]


def test_totals_minutes_failures(spark):
    facts = _facts(spark)
    t = rr.recharge_totals(facts).first()
    assert (t.orders, t.amount, t.success_count) == (5, Decimal("6510.500"), 3)
    minutes = {(r.minute, r.orders) for r in rr.orders_per_minute(facts).collect()}
    assert minutes == {("202401011000", 2), ("202401011001", 1), ("202401012359", 1), ("202401020000", 1)}
    failures = {(r.province, r.hour, r.failures) for r in rr.hourly_failures(facts).collect()}
    assert failures == {("北京", "2024010110", 1), ("广东", "2024010123", 0), ("UnknowCity", "2024010200", 1)}


def test_top_provinces_default_and_as_coded(spark):
    success = rr.province_success(_facts(spark))
    top = [(r.province, r.orders, r.success_rate) for r in rr.top_provinces(success).orderBy("rank").collect()]
    assert top == [("北京", 3, 66.7), ("UnknowCity", 1, 0.0), ("广东", 1, 100.0)]
    coded = [(r.province, r.orders, r.success_rate) for r in rr.top_provinces_as_coded(success).orderBy("rank").collect()]
    assert coded == [("UnknowCity", 1, 0), ("广东", 1, 100), ("北京", 3, 0)]


def test_region_reports_from_hourly_counts(spark):
    facts = _facts(spark)
    more = facts.union(facts.limit(2)).union(facts.withColumn("province", F.lit(None).cast("string")))  # repeated orders, no region
    for orders in (facts, more, facts.limit(0)):
        counts = rr.hour_counts(orders)
        for report in (rr.province_success, rr.hourly_failures):
            assert sorted(report(counts, counted=True).collect(), key=repr) == sorted(report(orders).collect(), key=repr)


def test_copies_count_once_and_resent_messages_twice(spark):
    # Offsets 0 and 1 are landed twice; line 0 is also resent under a new offset.
    from samples import EVENT_LINES

    msgs = messages_df(spark, lines=EVENT_LINES + [EVENT_LINES[0]], copies=(0, 1))
    facts = rc.recharge_facts(msgs, dim.load_dimension(lines_df(spark, DIMENSION_LINES)))
    assert facts.count() == 6
    dedup = rr.dedup_recharge_totals(rc.recharge_facts(msgs, dim.load_dimension(lines_df(spark, DIMENSION_LINES)),
                                                       keep=("kafka_ts",))).first()
    assert (dedup.orders, dedup.removed) == (5, 1)


def test_reject_reasons_in_order(spark):
    # Made-up broken messages, one per reason.
    lines = [
        "", "[]", '{"interFacRst":"0000"}',
        '{"serviceName":"reChargeNotifyReq"}',
        '{"serviceName":"reChargeNotifyReq","interFacRst":"0000"}',
        '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"N/A","requestId":"202401011000000001"}',
        '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"5","requestId":"2024010110"}',
        '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"5","requestId":"20240230100000000","receiveNotifyTime":"20240101100000001"}',
        '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000 ","chargefee":"-5","requestId":"2024ab0110000"}',
        '{"serviceName":" reChargeNotifyReq","interFacRst":"0000"}',
    ]
    reasons = {r.kafka_offset: r.reason for r in rc.recharge_rejects(messages_df(spark, lines=lines)).collect()}
    assert reasons == {0: "not_json", 1: "not_json", 2: "missing_service", 3: "missing_interface",
                       4: "missing_business", 5: "bad_amount", 6: "bad_request_id", 7: "bad_time"}
    facts = rc.recharge_facts(messages_df(spark, lines=lines), dim.load_dimension(lines_df(spark, DIMENSION_LINES)))
    only = facts.collect()
    assert [(r.kafka_offset, r.success, r.amount, r.day) for r in only] == [(8, 0, Decimal("-5.000"), "2024ab01")]


def test_decode_keeps_number_text_and_flags_non_objects(spark):
    lines = ['{"chargefee":1000,"provinceCode":107,"serviceName":" x "}', "[]", None, '{"chargefee":null}']
    rows = {r.kafka_offset: r for r in rc.decode_events(messages_df(spark, lines=lines)).collect()}
    assert (rows[0].charge_fee, rows[0].province_code, rows[0].service_name, rows[0].is_object) == ("1000", "107", " x ", True)
    assert not rows[1].is_object and rows[1].charge_fee is None
    assert not rows[2].is_object
    assert rows[3].is_object and rows[3].charge_fee is None


def test_minute_grid_fills_gaps(spark):
    grid = rr.orders_per_minute_dense(_facts(spark)).orderBy("minute_start").collect()
    assert grid[0].minute == "202401011000" and grid[-1].minute == "202401020000"
    assert len(grid) == 14 * 60 + 1
    assert sum(r.orders for r in grid) == 5
    assert grid[0].day == "20240101"


def test_percent_halves_up(spark):
    from sluice.functions.numbers import percent_half_up

    df = spark.createDataFrame([(2, 3), (1333, 2000), (1, 8), (0, 5), (5, 0)], "p long, w long")
    got = [r.r for r in df.select(percent_half_up("p", "w").alias("r")).collect()]
    assert got == [66.7, 66.7, 12.5, 0.0, None]
    assert F is not None


def test_numbers_keep_their_text_and_only_whole_objects_count(spark):
    from sluice.operators.recharge import decode_events

    # made up for the test
    values = ['{"chargefee": 10.50, "provinceCode":107}', '{"chargefee":12345678.90}', '{"chargefee":1e3,"memo":"a \\": 5, \\"b"}',
              '{"chargefee":"1.0"} junk', '{"chargefee":"1"} {"chargefee":"2"}', "{'chargefee':'1'}", '{"memo":"x\\":5"}', "[]", "5", "", None,
              '{"memo":"' + 'long "'.replace('"', "") * 3000 + '","chargefee":-7.00}']
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: (r.charge_fee, r.province_code, r.is_object) for r in decode_events(rows).collect()}
    assert got == {0: ("10.50", "107", True), 1: ("12345678.90", None, True), 2: ("1e3", None, True), 6: (None, None, True),
                   11: ("-7.00", None, True), **{i: (None, None, False) for i in (3, 4, 5, 7, 8, 9, 10)}}


def test_only_json_counts_as_an_object(spark):
    import json

    from sluice.operators.recharge import decode_events

    # made up for the test
    numbers = ["0", "-0", "7", "10.50", "-1.0", "1e3", "1E-2", "2.50e+1", "007", "-01", "1.2.3", "1-2", "1.", ".5", "+1", "1e", "--1",
               "0x1", "NaN", "-Infinity", "1 2", "1_0", "12345678901234567890123", "0.10 ", " 5.0"]
    values = [f'{{"chargefee":{n},"memo":"a"}}' for n in numbers] + [f'{{"memo":{{"x":[{n}]}},"chargefee":{n}}}' for n in numbers]
    one = '{"chargefee":"1"}'
    values += [one + rest for rest in ("", " \n", "]", "],[", f"],[{one}", f",{one}", f",{one}],", "}", ",", "x", "{", f" {one}")]
    values += ["[" + one, "[" + one + "]", '{"chargefee":"1","a":tru}', '{"a":"\n"}', '{"a":1,}', '{"chargefee":1.50,"b":"\\": 1.50"}']

    def expected(text):
        def refuse(name):
            raise ValueError(name)
        try:
            found = json.loads(text, parse_float=str, parse_int=str, parse_constant=refuse)
        except ValueError:
            return None, False
        return (found.get("chargefee"), True) if isinstance(found, dict) else (None, False)

    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: (r.charge_fee, r.is_object) for r in decode_events(rows).collect()}
    assert {values[i]: v for i, v in got.items()} == {v: expected(v) for v in values}


def test_times_are_parsed_once_when_outcomes_are_chosen(spark):
    orders = rc.classified_records(messages_df(spark), outcomes=(rc.ACCEPTED,))
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert plan.count("[0-9]{17}") == 2  # of the request and of its notification
