from decimal import Decimal

from samples import changes_df
from sluice.operators import keyed as kv


def test_attributes_lookup_and_profiles(spark):
    ch = changes_df(spark, [(1, "user", "name", "put", "Ann"), (2, "user", "age", "PUT", "30"),
                            (3, "user", "age", "delete", None), (3, "user", "age", "delete", None),
                            (4, "other", "x", "put", " v ")])
    latest = kv.latest_attributes(ch)
    assert {(r.key, r.field, r.value) for r in latest.collect()} == {("user", "name", "Ann"), ("other", "x", " v ")}
    req = spark.createDataFrame([(1, "user", "age"), (2, "user", "name"), (3, "user", None), (4, "USER", None)],
                                "request_id long, key string, field string")
    got = {r.request_id: r for r in kv.lookup_attributes(req, latest).collect()}
    assert got[1].value is None and not got[1].found
    assert got[2].value == "Ann" and got[2].found
    assert got[3].attributes == {"name": "Ann"} and got[3].found
    assert got[4].attributes is None and not got[4].found
    prof = {r.key: r for r in kv.entity_profiles(latest).collect()}
    assert prof["user"].fields == ["name"] and prof["user"].field_count == 1


def test_counter_balance(spark):
    ch = changes_df(spark, [(1, "ctr", "value", "put", "100"), (2, "ctr", "value", "add", "1"),
                            (3, "ctr", "value", "add", "99"), (4, "ctr", "value", "add", "-1"),
                            (5, "ctr", "value", "add", "-38"), (6, "ctr", "value", "add", "0.009"),
                            (6, "ctr", "value", "add", "0.009"), (7, "ctr", "value", "add", "x"),
                            (0, "ctr", "value", "add", "1000")])
    r = kv.counter_balances(ch).first()
    assert r.balance == Decimal("161.009000") and r.adds == 5 and r.bad_adds == 1


def test_late_reset_discards_earlier_adds(spark):
    ch = changes_df(spark, [(10, "c", "value", "add", "5"), (20, "c", "value", "put", "7"),
                            (15, "c", "value", "add", "3"), (30, "c", "value", "add", "2")])
    assert kv.counter_balances(ch).first().balance == Decimal("9.000000")


def test_leaderboard_order(spark):
    ch = changes_df(spark, [(i, "board:z", m, "put", str(i)) for i, m in enumerate(["5", "4", "3", "2", "1"], start=1)]
                    + [(6, "board:z", "3", "add", "10")])
    board = kv.leaderboard(ch).orderBy("rank").collect()
    assert [r.member for r in board] == ["5", "4", "2", "1", "3"]
    assert board[-1].score == Decimal("13.000000")
    top = kv.leaderboard_top(kv.leaderboard(ch), k=2).orderBy("position").collect()
    assert [r.member for r in top] == ["3", "1"]


def test_sets_union_and_sample(spark):
    ch = changes_df(spark, [(1, "set:red", "oak", "put", "1"), (2, "set:red", "elm", "delete", None),
                            (3, "set:red", "elm", "PUT", "1"), (4, "set:red", "oak", "delete", None),
                            (5, "set:blue", "elm", "put", "1"), (6, "set:blue", "fir", "put", "1"),
                            (7, "set:blue", "ash", "put", "1"), (8, "set:blue", "yew", "put", "1"),
                            (9, "set:grey", "yew", "put", "1"), (10, "set:grey", "yew", "delete", None)])
    members = kv.set_members(ch)
    assert {(r.key, r.set_size) for r in members.collect()} == {("set:red", 1), ("set:blue", 4)}
    union = kv.set_union(kv.current_members(ch), ["set:red", "set:blue"], "set:both")
    assert sorted(r.member for r in union.collect()) == ["ash", "elm", "fir", "yew"]
    picks = [sorted(tuple(r) for r in kv.sample_members(kv.current_members(ch), 3, seed=5).collect()) for _ in range(2)]
    assert picks[0] == picks[1]
    assert [k for k, _ in picks[0]] == ["set:blue"] * 3 + ["set:red"]


def test_compaction_of_the_attribute_store_keeps_order_and_deletions(spark, scratch):
    from sluice.operators import attribute_store as store
    from sluice.sinks.tables import compact_keyed

    store.merge_attribute_changes(spark, f"{scratch}/a", changes_df(spark, [(5, "u", "a", "put", "new"), (6, "u", "b", "delete", None)]), 0)
    store.merge_attribute_changes(spark, f"{scratch}/a", changes_df(spark, [(1, "u", "a", "put", "old")]), 1)
    compact_keyed(spark, f"{scratch}/a", ["key", "field"], f"{scratch}/b", newest_by="seq")
    store.merge_attribute_changes(spark, f"{scratch}/b", changes_df(spark, [(2, "u", "b", "put", "late")]), 1)
    assert [tuple(r) for r in store.current_attributes(spark, f"{scratch}/b").collect()] == [("u", "a", "new", 5)]


def test_attribute_store_merges_are_order_safe_and_repeatable(spark, scratch):
    from sluice.operators import attribute_store as store

    old = changes_df(spark, [(1, "u", "a", "put", "x"), (5, "u", "b", "delete", None), (6, "u", "c", "put", "c6")])
    late = changes_df(spark, [(3, "u", "b", "put", "resurrect?"), (2, "u", "a", "put", "older"),
                              (9, "u", "c", "DELETE", None), (8, "v", "a", "put", "new")])
    store.merge_attribute_changes(spark, scratch, old, 0)
    store.merge_attribute_changes(spark, scratch, late, 1)
    store.merge_attribute_changes(spark, scratch, late, 1)
    got = sorted(tuple(r) for r in store.current_attributes(spark, scratch).collect())
    both = old.unionByName(late)
    assert got == sorted(tuple(r) for r in kv.latest_attributes(both).collect())
    assert got == [("u", "a", "older", 2), ("v", "a", "new", 8)]


def test_a_compacted_log_gives_the_same_state(spark, data_root):
    from sluice.operators import keyed as kv
    from sluice.sources.tables import read_table

    log = read_table(spark, f"{data_root}/odd", "kv_changes")
    compact = kv.compact_change_log(log).cache()
    rows = lambda df: sorted(map(repr, df.collect()))
    for state in (kv.latest_attributes, kv.current_members, kv.board_scores,
                  lambda c: kv.counter_balances(c).select("key", "field", "balance")):
        assert rows(state(log)) == rows(state(compact))
    assert rows(kv.compact_change_log(compact)) == rows(compact)


def test_member_standings(spark):
    scores = [("e", 5), ("d", 1), ("c", 3), ("b", 3), ("a", 9)]
    ch = changes_df(spark, [(i, "board:z", m, "put", str(s)) for i, (m, s) in enumerate(scores)] + [(9, "user", "a", "put", "1")])
    asked = [(1, "board:z", "c"), (2, "board:z", "c"), (3, "board:z", "d"), (4, "board:z", None), (5, "board:z", "x"),
             (6, "board:none", "a"), (7, "user", "a")]
    req = spark.createDataFrame(asked, "request_id long, key string, field string")
    got = {r.request_id: (r.score and int(r.score), r["rank"], r.members, r.around) for r in kv.member_standings(req, ch, n=1).collect()}
    assert got == {1: (3, 3, 5, ["b", "c", "e"]), 2: (3, 3, 5, ["b", "c", "e"]), 3: (1, 1, 5, ["d", "b"]),
                   4: (None, None, 5, None), 5: (None, None, 5, None), 6: (None, None, 0, None)}
