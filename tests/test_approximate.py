"""Approximate queries checked against exact answers computed by brute force in Python."""

import math
import os
from collections import defaultdict

from sluice.plans import postings, recharge


def _within_rank(values, got, q, tol_frac=0.01):
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, v in enumerate(values) if (i + 1) >= q * n)  # smallest v with >= q*n at or below
    tol = math.ceil(tol_frac * n)
    ranks = [i for i, v in enumerate(values) if v == got]
    return any(abs(r - exact_rank) <= tol for r in ranks)


def test_latency_percentiles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts = recharge.facts(spark, folder).filter("success = 1").select("province", "latency_ms").collect()
    by = defaultdict(list)
    for r in facts:
        by[r.province].append(r.latency_ms)
    for row in recharge.latency_percentiles(spark, folder).collect():
        vals = by[row.province]
        assert row.successes == len(vals)
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for q, got in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _within_rank(vals, got, q), (row.province, q, got)


def test_city_salary_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    norm = postings.normalized(spark, folder).filter("yuan_per_year is not null").select("city", "wan_per_month").collect()
    by = defaultdict(list)
    for r in norm:
        by[r.city].append(r.wan_per_month)
    for row in postings.city_salary_median(spark, folder).collect():
        assert row.postings == len(by[row.city])
        assert _within_rank(by[row.city], row.median_wan_per_month, 0.5)


def test_distinct_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts = recharge.facts(spark, folder).select("hour", "request_id").collect()
    exact = defaultdict(set)
    for r in facts:
        exact[r.hour].add(r.request_id)
    for row in recharge.distinct_requests_per_hour(spark, folder).collect():
        n = len(exact[row.hour])
        assert n <= row.orders and abs(row.distinct_requests - n) <= 0.05 * n
    rows = postings.parse_postings(spark, folder).select("city", "company").collect()
    companies = defaultdict(set)
    for r in rows:
        companies[r.city].add(r.company)
    for row in postings.distinct_companies_per_city(spark, folder).collect():
        n = len(companies[row.city])
        assert abs(row.companies - n) <= 0.05 * n
