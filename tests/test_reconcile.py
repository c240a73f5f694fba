"""Key-by-key reconciliation and its verdict."""

from __future__ import annotations

from ridgeline.operators.reconcile import reconcile, reconcile_verdict

LEFT = [("a", 1.0), ("b", 1.0), ("c", None), ("d", None), ("e", 1.0), ("g", 1.0), ("g", 1.0), (None, 2.0)]
RIGHT = [("a", 1.0000005), ("b", 1.000002), ("c", None), ("d", 0.0), ("f", 1.0), ("g", 1.0), (None, 2.0)]


def frames(spark):
    left = spark.createDataFrame(LEFT, "k string, v double")
    right = spark.createDataFrame(RIGHT, "k string, v double")
    return left, right


def test_every_status(spark):
    left, right = frames(spark)
    diff = reconcile(left, right, ["k"], approx=["v"], tol=1e-6)
    got = {r["k"]: r["status"] for r in diff.collect()}
    assert got == {
        "a": "match",
        "b": "mismatch",
        "c": "match",
        "d": "mismatch",
        "e": "left_only",
        "f": "right_only",
        "g": "duplicate_key",
        None: "match",
    }


def test_verdict_fails_on_this_pair_and_passes_a_table_against_itself(spark):
    left, right = frames(spark)
    diff = reconcile(left, right, ["k"], approx=["v"])
    v = reconcile_verdict(diff).first()
    assert (v["left_rows"], v["right_rows"], v["n_match"], v["passed"]) == (8, 7, 3, False)
    same = reconcile(right, right, ["k"], approx=["v"])
    assert reconcile_verdict(same).first()["passed"] is True


def test_verdict_of_two_empty_sides(spark):
    empty = spark.createDataFrame([], "k int, v double")
    v = reconcile_verdict(reconcile(empty, empty, ["k"], approx=["v"])).first()
    assert (v["left_rows"], v["right_rows"], v["n_match"], v["passed"]) == (0, 0, 0, True)
