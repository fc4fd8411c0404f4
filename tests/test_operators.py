from pyspark.sql import functions as F

import feeds
from lakeledger.operators import Rule, evaluate_rules, first_per_key, flag_reference, last_per_key
from lakeledger.operators.aggregates import bucket_sums, side_by_side, summarize
from lakeledger.operators.dedup import first_of_mostly_single, split_repeated


def test_first_and_last_per_key_with_null_keys_and_ties(spark):
    df = spark.createDataFrame(
        [("k", 2, "b"), ("k", 1, "z"), ("k", 1, "a"), (None, 5, "n1"), (None, 3, "n2"), ("j", 7, None), ("j", 7, "x")],
        "k string, seq int, v string",
    )
    order = [F.col("seq"), F.col("v")]
    first = {r.k: (r.seq, r.v) for r in first_per_key(df, F.col("k"), order).collect()}
    assert first == {"k": (1, "a"), None: (3, "n2"), "j": (7, None)}
    last = {r.k: (r.seq, r.v) for r in last_per_key(df, F.col("k"), order).collect()}
    assert last == {"k": (2, "b"), None: (5, "n1"), "j": (7, "x")}


def test_rules_null_result_fails_and_first_reason_wins(spark):
    df = spark.createDataFrame([(None, 5), ("x", -1), ("x", 3), ("y", None)], "t string, n int")
    rules = [
        Rule("ok_t", F.col("t").isin("x"), "bad t"),
        Rule("ok_n", F.col("n") > 0, "bad n"),
    ]
    rows = {(r.t, r.n): r for r in evaluate_rules(df, rules).collect()}
    assert rows[(None, 5)].ok_t is False and rows[(None, 5)].quarantine_reason == "bad t"
    assert rows[("x", -1)].quarantine_reason == "bad n"
    assert rows[("x", 3)].is_valid_record is True and rows[("x", 3)].quarantine_reason is None
    assert rows[("y", None)].ok_t is False and rows[("y", None)].ok_n is False
    unknown = {(r.t, r.n): r for r in evaluate_rules(df, rules, null_verdict="unknown").collect()}
    assert unknown[(None, 5)].ok_t is None and unknown[(None, 5)].is_valid_record is None


def test_reference_flag_keeps_each_child_once(spark):
    child = spark.createDataFrame([("a1", "c1"), ("a2", "c9"), ("a3", None), ("a4", "c1")], "id string, fk string")
    parent = spark.createDataFrame([("c1", "x"), ("c2", "y")], "pk string, attr string")
    out = flag_reference(child, F.col("fk"), parent, "pk", "ok", carry=("attr",))
    rows = {r.id: (r.ok, r._parent_attr) for r in out.collect()}
    assert rows == {"a1": (True, "x"), "a2": (False, None), "a3": (False, None), "a4": (True, "x")}


def test_aggregates_empty_and_buckets(spark):
    empty = spark.createDataFrame([], "amount double")
    row = summarize(empty, "amount").first()
    assert row.asDict() == {
        "total_transaction_value": None, "avg_transaction_value": None,
        "max_transaction_value": None, "min_transaction_value": None,
    }
    df = spark.createDataFrame([("a", "in", 1.0), ("a", "out", 2.0), ("b", "in", float("nan"))], "k string, t string, amount double")
    sums = {r.k: r for r in bucket_sums(df, ["k"], "amount", {"i": F.col("t") == "in", "o": F.col("t") == "out"}).collect()}
    assert sums["a"].i == 1.0 and sums["a"].o == 2.0 and sums["b"].o == 0.0 and sums["b"].i != sums["b"].i
    both = side_by_side(spark.range(3).agg(F.count("*").alias("n")), spark.range(2).agg(F.sum("id").alias("s"))).first()
    assert both.n == 3 and both.s == 1


def test_enrich_keeps_unmatched_facts(spark):
    from lakeledger.operators import enrich

    facts = spark.createDataFrame([("t1", "a1"), ("t2", "a9")], "tid string, account_id string")
    dim = spark.createDataFrame([("a1", "c1", "Savings")], "account_id string, customer_id string, account_type string")
    got = {r.tid: (r.customer_id, r.account_type) for r in enrich(facts, dim, "account_id", ["customer_id", "account_type"]).collect()}
    assert got == {"t1": ("c1", "Savings"), "t2": (None, None)}


def test_splitting_by_repetition_loses_no_row_and_keeps_repeated_keys_together(spark):
    df = spark.range(4000).select(F.when(F.col("id") >= 100, F.col("id") % 3500).cast("string").alias("k"), F.col("id").alias("seq"))
    single, repeated = split_repeated(df, F.col("k"))
    assert single.unionByName(repeated).exceptAll(df).isEmpty() and single.count() + repeated.count() == 4000
    assert single.groupBy("k").count().where("count > 1").isEmpty()
    assert single.select("k").intersect(repeated.select("k")).isEmpty()
    assert single.count() > 2900  # nearly all keys that come once are told apart
    first = first_of_mostly_single(df, F.col("k"), [F.col("seq")])
    assert sorted(first.collect(), key=str) == sorted(first_per_key(df, F.col("k"), [F.col("seq")]).collect(), key=str)


def test_first_rows_among_given_keys_only(spark):
    df = spark.range(4000).select(F.when(F.col("id") >= 100, F.col("id") % 3500).cast("string").alias("k"), F.col("id").alias("seq"))
    keys = df.select("k").distinct()
    for among in (keys.where("k is null or k % 3 = 0"), keys.where("k % 2 = 0")):
        first = first_of_mostly_single(df, F.col("k"), [F.col("seq")], among)
        exact = first_per_key(df, F.col("k"), [F.col("seq")]).join(among.withColumnRenamed("k", "w"), F.col("k").eqNullSafe(F.col("w")), "left_semi")
        assert sorted(first.collect(), key=str) == sorted(exact.collect(), key=str)


def test_rows_with_a_single_key_are_not_sorted_for_the_first_of_each_key(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), F.lit("text").alias("v"))
    plan = first_of_mostly_single(df, F.col("k"), [F.col("v")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Window")
