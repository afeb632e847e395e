"""Small inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from sluice.sources.tables import CHANGES_SCHEMA, LINES_SCHEMA, MESSAGES_SCHEMA

# Made-up top-up notifications: five accepted orders, two filtered records, one broken message.
EVENT_LINES = [
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"1000","requestId":"20240101100000000001","receiveNotifyTime":"20240101100001500","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","interFacRst":"0000","bussinessRst":"0000","chargefee":"2000","requestId":"20240101100030000002","receiveNotifyTime":"20240101100030250","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0001","chargefee":"3000","requestId":"20240101100100000003","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"500","requestId":"20240101235959900004","receiveNotifyTime":"20240102000000150","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0001","chargefee":10.5,"requestId":"20240102000000000005","provinceCode":"999"}',
    '{"serviceName":"otherReq","interFacRst":"0000"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"9999"}',
    '{bad',
]

# Made-up dimension: code 200 is defined twice; the later line wins and its extra token is ignored.
DIMENSION_LINES = ["100 北京", "200 旧名", "200 广东 extra"]

BASE_TS = dt.datetime(2024, 1, 2, 0, 0, 0)


def messages_df(spark, lines=EVENT_LINES, topic="topup_notify", partition=0, first_offset=0, copies=()):
    rows = []
    for i, value in enumerate(lines):
        row = (topic, partition, first_offset + i, BASE_TS + dt.timedelta(seconds=i), None, value)
        rows.append(row)
        if i in copies:
            rows.append(row)
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], LINES_SCHEMA)


def changes_df(spark, changes):
    """changes: (seq, key, field, op, value) tuples; changed_at follows seq."""
    rows = [(seq, key, field, op, value, BASE_TS + dt.timedelta(seconds=seq)) for seq, key, field, op, value in changes]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)
