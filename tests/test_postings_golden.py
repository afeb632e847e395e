from decimal import Decimal

from samples import lines_df
from sluice.operators import postings as po

# Made-up postings, one per salary form, all in one city.
SALARIES = ["0.8-1.3万/月", "1.2-2万/月", "6-8千/月", "15-24万/年", "20-30万/年", "150元/天", "10万以上/月", "面议", "8000/月"]


def _lines(spark, extra=()):
    rows = [f"工程师\t公司{i}\t青岛\t{s}\t11-22" for i, s in enumerate(SALARIES)] + list(extra)
    return lines_df(spark, rows)


def test_salary_normalisation(spark):
    norm = {r.salary: r for r in po.normalize_salaries(po.parse_postings(_lines(spark))).collect()}
    assert norm["0.8-1.3万/月"].wan_per_month == 1.3
    assert norm["1.2-2万/月"].yuan_per_year == Decimal("240000.0000")
    assert norm["6-8千/月"].wan_per_month == 0.8
    assert norm["15-24万/年"].wan_per_month == 2.0 and norm["15-24万/年"].period == "年"
    assert norm["150元/天"].wan_per_month == 0.015 and norm["150元/天"].unit == "元"
    for bad in ("10万以上/月", "面议", "8000/月"):
        assert norm[bad].yuan_per_year is None and norm[bad].unit is None and norm[bad].period is None


def test_statistics(spark):
    postings = po.parse_postings(_lines(spark))
    norm = po.normalize_salaries(postings)
    share = po.annual_salary_share(po.flag_annual(postings)).first()
    assert (share.postings, share.annual) == (9, 2) and abs(share.share - 2 / 9) < 1e-15
    stats = po.city_salary_stats(norm).first()
    assert stats.postings == 6 and abs(stats.mean_wan_per_month - 8.615 / 6) < 1e-12 and round(stats.mean_wan_per_month, 2) == 1.44
    assert po.high_salary_count(norm).first().postings == 1
    assert po.high_salary_count(norm, threshold=Decimal("0.8")).first().postings == 4


def test_line_shapes(spark):
    extra = [
        "工程师\t公司\t青岛\t\t11-22",            # blank salary: four tokens
        "数据 工程师\t公司\t青岛\t1-2万/月\t11-22",  # space in title: six tokens
        "数据 工程师\t公司\t青岛\t\t11-22",          # both: five shifted tokens
        "工程师\t公司\t青岛\t1-2万/月\t11-22 \t ",   # trailing whitespace
        "",
        "   ",
        " 工程师 公司 青岛 1-2万/月",               # leading space: empty first token
        "工程师　公司 青岛 1-2万/月 11-22 x",    # U+3000 is not a separator
    ]
    lines = _lines(spark, extra)
    kept = {r.line_no: r for r in po.parse_postings(lines).collect()}
    n = len(SALARIES)
    assert n + 3 in kept and kept[n + 3].salary == "青岛" and kept[n + 3].city == "公司"
    assert n + 4 in kept and kept[n + 4].posted == "11-22"
    assert n + 7 in kept and kept[n + 7].title == ""
    assert n + 8 in kept and kept[n + 8].title == "工程师　公司"
    assert n + 1 not in kept and n + 2 not in kept and n + 5 not in kept and n + 6 not in kept
    rejects = {r.line_no: (r.reason, r.token_count) for r in po.posting_rejects(lines).collect()}
    assert rejects[n + 1] == ("token_count", 4)
    assert rejects[n + 2] == ("token_count", 6)
    assert rejects[n + 3] == ("bad_salary", 5)
    assert rejects[n + 5] == ("blank", 0) and rejects[n + 6] == ("blank", 0)
    assert n + 4 not in rejects


def test_bands_are_exact(spark):
    bands = {(r.band_low, r.postings) for r in po.city_salary_bands(po.normalize_salaries(po.parse_postings(_lines(spark)))).collect()}
    assert (Decimal("2.0000"), 2) in bands  # 1.2-2万/月 and 15-24万/年 sit exactly on 2.0
    assert (Decimal("0.0000"), 1) in bands  # 150元/天


def test_oversized_salaries_are_rejected_and_stop_nothing(spark):
    from sluice.operators import postings as ops

    lines = spark.createDataFrame([(1, f"a b c {'9' * 20}万/年 03-02"), (2, f"a b c {'9' * 28}元/月 03-02"), (3, "a b c 1-2万/月 03-02")],
                                  "line_no long, line string")
    amounts = {r.line_no: r.yuan_per_year for r in ops.normalize_salaries(ops.parse_postings(lines)).collect()}
    assert amounts[1] is None and amounts[2] is None and amounts[3] == 240000
    assert {(r.line_no, r.reason) for r in ops.posting_rejects(lines).collect()} == {(1, "bad_salary"), (2, "bad_salary")}


def test_recovered_postings(spark):
    lines = ["Big Data Engineer 甲公司 东岚 1-1.5 万/月 11-22", "甲 乙 丙 1-2万/月 11-22", "甲　乙　丙　丁 1-2万/月 11-22",
             "a b 甲 乙 丙 面议 11-22", "甲 乙 1-2 万/月 11-22", "", " a b 甲 丙 15-24万/年 11-22 "]
    got = [tuple(r)[:6] for r in po.recover_postings(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [(1, "Big Data Engineer", "甲公司", "东岚", "1-1.5万/月", "11-22"), (3, "甲 乙", "丙", "丁", "1-2万/月", "11-22"),
                   (7, "a b", "甲", "丙", "15-24万/年", "11-22")]
