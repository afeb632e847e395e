"""Keyed state rebuilt from a change log ``(seq, key, field, op, value, changed_at)``.

Rows with the same seq are one change (copies are identical), ``op`` is compared ignoring case,
and the change with the highest seq decides. ``max_by`` over seq is order-independent and
aggregates partially inside each task, so neither arrival order, copies nor a hot key (one key
taking a third of all changes) concentrate work in one task.

What is aggregated from the log and used several times (for a size check and in joins) is checkpointed, so that the log is
aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import is_decimal_text
from sluice.operators.joins import lookup_join
from sluice.operators.ranking import extreme_before, rank_in_groups, top_k_per_group

PUT, ADD, DELETE = "put", "add", "delete"
BALANCE_TYPE = "decimal(38,6)"
PAIR = ["key", "field"]


def _op() -> F.Column:
    return F.lower(F.col("op"))


def latest_attributes(changes: DataFrame) -> DataFrame:
    """(key, field, value, seq) whose highest-seq put or delete is a put."""
    decided = (changes.filter(_op().isin(PUT, DELETE))
               .groupBy(*PAIR).agg(F.max_by(F.struct(_op().alias("op"), "value", "seq"), "seq").alias("w")))
    return decided.filter(F.col("w.op") == PUT).select(*PAIR, "w.value", "w.seq")


def attributes_as_of(changes: DataFrame, as_of) -> DataFrame:
    """latest_attributes over the changes made at or before ``as_of`` (a timestamp or its text)."""
    return latest_attributes(changes.filter(F.col("changed_at") <= F.lit(as_of).cast("timestamp")))


def attribute_history(changes: DataFrame) -> DataFrame:
    """Every put that was current for some time, with the time from which and until which it was.

    ``valid_to`` is the earliest time of the puts and deletes with a higher seq, since change times need not follow
    the order of seq; NULL while the value is still current. A put replaced at or before its own time has no row.
    """
    decisive = (changes.filter(_op().isin(PUT, DELETE)).dropDuplicates(["seq"])
                .select(*PAIR, "value", "seq", _op().alias("op"), F.col("changed_at").alias("valid_from")))
    ended = extreme_before(decisive, PAIR, [F.desc("seq")], F.col("valid_from"), "valid_to")
    return (ended.filter((F.col("op") == PUT) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .select(*PAIR, "value", "seq", "valid_from", "valid_to"))


def compact_change_log(changes: DataFrame) -> DataFrame:
    """The log reduced to two changes per (key, field) at most, from which all current state follows unchanged.

    The last put or delete stays as it is. All adds become one at the place of the last add, with the exact sum of the
    numeric adds after that put or delete. Deletions stay, so that older changes that arrive later can't undo them.
    """
    c = changes.select("seq", *PAIR, _op().alias("op"), "value", "changed_at")
    is_base, is_add = F.col("op").isin(PUT, DELETE), F.col("op") == ADD
    last = (c.groupBy(*PAIR)
            .agg(F.max_by(F.when(is_base, F.struct("seq", "op", "value", "changed_at")), F.when(is_base, F.col("seq"))).alias("base"),
                 F.max_by(F.when(is_add, F.struct("seq", "changed_at")), F.when(is_add, F.col("seq"))).alias("add"),
                 F.count_if(is_add).alias("_adds"))
            .checkpoint())
    adds = c.filter(is_add & is_decimal_text("value")).select(*PAIR, "seq", "value").dropDuplicates(["seq"])
    bases = last.filter("_adds > 0").select(*PAIR, F.col("base.seq").alias("base_seq"), "_adds")
    sums = (lookup_join(adds, bases, PAIR, "inner", weight="_adds")
            .filter(F.col("base_seq").isNull() | (F.col("seq") > F.col("base_seq")))
            .groupBy(*PAIR).agg(F.sum(F.col("value").try_cast(BALANCE_TYPE)).alias("total")))
    total = F.coalesce("total", F.lit(0)).cast(BALANCE_TYPE).cast("string")
    added = F.struct(F.col("add.seq").alias("seq"), F.lit(ADD).alias("op"),
                     F.regexp_replace(total, "[.]?0+$", "").alias("value"), F.col("add.changed_at").alias("changed_at"))
    rows = F.array(F.col("base"), F.when(F.col("add").isNotNull(), added))
    return (last.join(sums, PAIR, "left").select(*PAIR, F.inline(F.filter(rows, lambda x: x.isNotNull())))
            .select("seq", *PAIR, "op", "value", "changed_at"))


def entity_profiles(latest: DataFrame) -> DataFrame:
    """Per key: the attribute map, field names (ascending), values in the same order and the count."""
    entries = F.sort_array(F.collect_list(F.struct("field", "value")))
    return (latest.groupBy("key").agg(entries.alias("e"))
            .select("key",
                    F.map_from_entries("e").alias("attributes"),
                    F.transform("e", lambda x: x["field"]).alias("fields"),
                    F.transform("e", lambda x: x["value"]).alias("values"),
                    F.size("e").cast("int").alias("field_count")))


def lookup_attributes(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Answer (key, field) lookups; a NULL field asks for the key's whole attribute map.

    Only requested keys are looked up, each once, and requests for a hot key are spread over several tasks.
    """
    asked = requests.groupBy("key").agg(F.max(F.col("field").isNull()).alias("_whole"))
    current = latest.join(asked, "key").select(*PAIR, "value", "_whole").checkpoint()
    empty = F.lit(None).cast("map<string,string>")
    by_field = (lookup_join(requests.filter(F.col("field").isNotNull()),
                            current.select(*PAIR, "value", F.lit(True).alias("_hit")), PAIR, "left")
                .select("request_id", "key", "field", "value", empty.alias("attributes"),
                        F.coalesce("_hit", F.lit(False)).alias("found")))
    profiles = entity_profiles(current.filter("_whole")).select("key", "attributes").checkpoint()
    by_key = (lookup_join(requests.filter(F.col("field").isNull()), profiles, ["key"], "left")
              .select("request_id", "key", "field", F.lit(None).cast("string").alias("value"), "attributes",
                      F.col("attributes").isNotNull().alias("found")))
    return by_field.unionByName(by_key)


def _add_counts(changes: DataFrame) -> list[F.Column]:
    """How many numeric and other adds a row stands for: what ``fold_counter_changes`` recorded, or the row itself."""
    numeric = is_decimal_text("value")
    counts = {"adds": numeric.cast("long"), "bad_adds": (~numeric).cast("long")}
    return [F.col(name) if name in changes.columns else one.alias(name) for name, one in counts.items()]


def fold_counter_changes(changes: DataFrame, settled_seq: int) -> DataFrame:
    """The changes that can still matter to ``counter_balances``, whatever arrives later.

    These are each counter's last put or delete, the adds after it, and its last add. Adds up to ``settled_seq``, below which
    nothing new arrives, become one row for each counter.
    """
    c = changes.select("seq", *PAIR, _op().alias("op"), "value", *_add_counts(changes)).dropDuplicates(["seq"])
    is_add = F.col("op") == ADD
    pairs = (c.groupBy(*PAIR)
             .agg(F.max(F.when(F.col("op").isin(PUT, DELETE), F.col("seq"))).alias("_base"), F.max(F.when(is_add, F.col("seq"))).alias("_add"),
                  F.count(F.lit(1)).alias("_changes"))
             .checkpoint())
    counts = is_add & (F.col("_base").isNull() | (F.col("seq") > F.col("_base")))
    live = (lookup_join(c, pairs, PAIR, "inner", weight="_changes").withColumn("_counts", counts)
            .filter(F.col("_counts") | (F.col("seq") == F.col("_base")) | (F.col("seq") == F.col("_add"))))
    settled = is_add & (F.col("seq") <= settled_seq)
    number = F.when(F.col("_counts") & is_decimal_text("value"), F.col("value").try_cast(BALANCE_TYPE))
    total = lambda name: F.sum(F.when(F.col("_counts"), F.col(name)).otherwise(0)).alias(name)
    sums = (live.filter(settled).groupBy(*PAIR)
            .agg(F.max("seq").alias("seq"), F.lit(ADD).alias("op"), F.coalesce(F.sum(number), F.lit(0)).cast("string").alias("value"),
                 total("adds"), total("bad_adds")))
    return live.filter(~settled).select(*c.columns).unionByName(sums)


def _balances(changes: DataFrame, include_put_only: bool) -> DataFrame:
    """Per (key, field): base (last put/delete), the exact sum of numeric adds after it, and counts.

    One aggregation per pair finds the base and counts the pair's adds; the adds (copies removed
    by seq) are then joined to their pair's base seq through a size-checked lookup join that splits
    only counters with many adds over several tasks, and summed with partial aggregation.
    """
    c = changes.select("seq", *PAIR, _op().alias("op"), "value", *_add_counts(changes))
    is_base = F.col("op").isin(PUT, DELETE)
    pairs = (c.groupBy(*PAIR)
             .agg(F.max_by(F.when(is_base, F.struct("op", "value", "seq")), F.when(is_base, F.col("seq"))).alias("b"),
                  F.count_if(F.col("op") == ADD).alias("_adds"))
             .select(*PAIR, F.col("b.seq").alias("base_seq"),
                     F.when(F.col("b.op") == DELETE, F.lit(0).cast(BALANCE_TYPE))
                     .when(F.col("b.op") == PUT,
                           F.when(is_decimal_text("b.value"), F.col("b.value").try_cast(BALANCE_TYPE)))
                     .alias("base"),
                     (F.col("_adds") > 0).alias("has_add"), (F.col("b.op") == PUT).alias("is_put"), "_adds"))
    scope = F.col("has_add") | (F.col("is_put") if include_put_only else F.lit(False))
    pairs = pairs.filter(scope).checkpoint()
    adds = c.filter(F.col("op") == ADD).select(*PAIR, "seq", "value", "adds", "bad_adds").dropDuplicates(["seq"])
    after = (lookup_join(adds, pairs.filter("has_add").select(*PAIR, "base_seq", "_adds"), PAIR, "inner",
                         weight="_adds")
             .filter(F.col("base_seq").isNull() | (F.col("seq") > F.col("base_seq"))))
    summed = after.groupBy(*PAIR).agg(
        F.sum(F.when(is_decimal_text("value"), F.col("value").try_cast(BALANCE_TYPE))).alias("add_sum"),
        F.sum("adds").alias("adds"), F.sum("bad_adds").alias("bad_adds"))
    base_value = F.when(F.col("base_seq").isNull(), F.lit(0).cast(BALANCE_TYPE)).otherwise(F.col("base"))
    return (pairs.join(summed, PAIR, "left")
            .select(*PAIR,
                    (base_value + F.coalesce(F.col("add_sum"), F.lit(0).cast(BALANCE_TYPE))).cast(BALANCE_TYPE).alias("balance"),
                    F.coalesce("adds", F.lit(0)).cast("long").alias("adds"),
                    F.coalesce("bad_adds", F.lit(0)).cast("long").alias("bad_adds")))


def counter_balances(changes: DataFrame) -> DataFrame:
    """Balance of every (key, field) with an add: last reset (put value, delete = 0, none = 0) plus later adds.

    ``adds`` and ``bad_adds`` count the numeric and non-numeric add changes after the reset.
    """
    return _balances(changes, include_put_only=False)


def board_scores(changes: DataFrame, key_prefix: str = "board:") -> DataFrame:
    """Members of keys starting with ``key_prefix`` with their score."""
    boards = changes.filter(F.col("key").startswith(key_prefix))
    return (_balances(boards, include_put_only=True).filter(F.col("balance").isNotNull())
            .select("key", F.col("field").alias("member"), F.col("balance").alias("score")))


def leaderboard(changes: DataFrame, key_prefix: str = "board:") -> DataFrame:
    """The scores of ``board_scores`` with their 1-based ascending rank in the key."""
    scores = board_scores(changes, key_prefix)
    return rank_in_groups(scores, ["key"], [F.asc("score"), F.asc("member")], "rank").select("key", "member", "score", "rank")


def leaderboard_top(scores: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_per_group(scores.select("key", "member", "score"), ["key"], [F.desc("score"), F.asc("member")], k)
    return top.select("key", "position", "member", "score")


def member_standings(requests: DataFrame, changes: DataFrame, key_prefix: str = "board:", n: int = 2) -> DataFrame:
    """Answer each request for a member (``field``) of a leaderboard: score, rank, and the members up to ``n`` ranks away.

    Only requested boards are ranked. Each requested member is answered once, by looking up the ranks around its own, so
    neither a large board nor a popular member gathers in one task. Unknown and NULL members get the board's size alone.
    """
    requests = requests.filter(F.col("key").startswith(key_prefix)).select("request_id", "key", F.col("field").alias("member"))
    boards = lookup_join(changes, requests.select("key").distinct(), ["key"], "left_semi")
    board = leaderboard(boards, key_prefix).checkpoint()
    asked = board.join(requests.select("key", "member").distinct(), ["key", "member"])
    places = asked.select("*", F.explode(F.sequence(F.col("rank") - n, F.col("rank") + n)).alias("_place"))
    neighbours = board.select("key", F.col("rank").alias("_place"), F.col("member").alias("_neighbour"))
    around = F.transform(F.sort_array(F.collect_list(F.struct("_place", "_neighbour"))), lambda x: x["_neighbour"])
    standings = (places.join(neighbours, ["key", "_place"])
                 .groupBy("key", "member", "score", "rank").agg(around.alias("around")).checkpoint())
    sizes = board.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    answered = lookup_join(lookup_join(requests, standings, ["key", "member"], "left"), sizes, ["key"], "left")
    return answered.select("request_id", "key", "member", "score", "rank", F.coalesce("members", F.lit(0)).alias("members"), "around")


def current_members(changes: DataFrame, key_prefix: str = "set:") -> DataFrame:
    """Current members per set key (last put or delete wins)."""
    sets = changes.filter(F.col("key").startswith(key_prefix))
    decided = (sets.filter(_op().isin(PUT, DELETE))
               .groupBy("key", F.col("field").alias("member"))
               .agg(F.max_by(_op(), "seq").alias("last_op")))
    return decided.filter(F.col("last_op") == PUT).select("key", "member")


def set_members(changes: DataFrame, key_prefix: str = "set:") -> DataFrame:
    """The members of ``current_members`` with their set's size."""
    members = current_members(changes, key_prefix).checkpoint()
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("set_size"))
    return lookup_join(members, sizes, ["key"], "inner", weight="set_size").select("key", "member", "set_size")


def set_union(members: DataFrame, source_keys: Sequence[str], target_key: str) -> DataFrame:
    """The distinct members current in any of ``source_keys``, stored under ``target_key``."""
    return (members.filter(F.col("key").isin(list(source_keys))).select("member").distinct()
            .select(F.lit(target_key).alias("key"), "member"))


def sample_members(members: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """min(n, size) distinct members per set, chosen by a seeded hash so reruns pick the same ones."""
    keyed = members.select("key", "member", F.xxhash64(F.lit(seed), "key", "member").alias("_pick"))
    return top_k_per_group(keyed, ["key"], [F.asc("_pick"), F.asc("member")], n).select("key", "member")
