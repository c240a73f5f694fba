"""Run-record validation and normalisation, and per-run stage latencies."""

from __future__ import annotations

import datetime as dt

from ridgeline.operators.runs import parse_runs, stage_latency, validate_run_files
from ridgeline.schemas import STAGE_EVENTS

# Made-up result files for the test: the name match, numeric text, the legacy field, an
# explicit null latency, a null stack, missing keys, a list, truncated JSON and bare NaN.
FILES = {
    "r/1.json": '{"stack":"a","dataset":"X_10GB","latency_total_s":4}',
    "r/2.json": '{"stack":"a","volume_gb_disk":"8.0","latency_sec":6}',
    "r/3.json": '{"stack":"b","volume_gb_disk":7.999,"latency_total_s":1,"latency_sec":9}',
    "r/4.json": '{"stack":"b","volume_gb_disk":"n/a","latency_total_s":null,"latency_sec":9}',
    "r/5.json": '{"stack":null,"dataset":"100gb","latency_total_s":2}',
    "r/6.json": '{"stack":"a"}',
    "r/7.json": '{"latency_total_s":1}',
    "r/8.json": '[{"stack":"a","latency_total_s":1}]',
    "r/9.json": '{"stack":',
    "r\\10.json": '{"stack": "c", "latency_total_s": NaN, "t_agg_s": 2.5, "ok": true}',
    "r/11.log": "not json",
}


def files_frame(spark):
    stamp = dt.datetime(2025, 1, 6)
    return spark.createDataFrame(
        [(p, c, stamp) for p, c in FILES.items()], "path string, content string, modified_at timestamp"
    )


def test_verdicts(spark):
    got = {r["_file"]: r["verdict"] for r in validate_run_files(files_frame(spark)).collect()}
    assert got == {
        "r/1.json": "valid",
        "r/2.json": "valid",
        "r/3.json": "valid",
        "r/4.json": "valid",
        "r/5.json": "valid",
        "r/6.json": "no_latency_key",
        "r/7.json": "no_stack_key",
        "r/8.json": "not_object",
        "r/9.json": "invalid_json",
        "r/10.json": "valid",
    }


def test_normalised_runs(spark):
    runs = {r["_file"]: r for r in parse_runs(files_frame(spark)).collect()}
    expect = {
        "r/1.json": ("10gb", 4.0),
        "r/2.json": ("10gb", 6.0),
        "r/3.json": ("1gb", 1.0),
        "r/4.json": ("1gb", None),
        "r/5.json": ("1gb", 2.0),
        "r/10.json": ("1gb", None),
    }
    assert {k: (v["dataset_group"], v["latency_total_s"]) for k, v in runs.items()} == expect
    assert runs["r/10.json"]["t_agg_s"] == 2.5
    assert runs["r/10.json"]["ok"] is True
    assert runs["r/1.json"]["ok"] is None


def test_stage_latency_from_events(spark):
    t0 = dt.datetime(2025, 1, 6, 12, 0, 0)
    sec = lambda s: t0 + dt.timedelta(seconds=s)
    spans = [("setup", 0, 2), ("ingest", 2, 3), ("clean", 3, 6), ("agg", 6, 8), ("export", 8, 9)]
    events = [(i, "run", st, sec(a), sec(b), sec(b + 1)) for i, (st, a, b) in enumerate(spans)]
    events.append(events[1])
    df = spark.createDataFrame(events, STAGE_EVENTS)
    r = stage_latency(df).first()
    assert (r["t_ingest_s"], r["t_clean_s"], r["t_agg_s"], r["t_export_s"]) == (1.0, 3.0, 2.0, 1.0)
    assert (r["latency_total_s"], r["n_events"]) == (9.0, 5)


def test_union_of_record_shapes_and_rounding(spark):
    from ridgeline.operators.runs import round_metric, union_runs

    a = spark.createDataFrame([("x", 1.0625)], "stack string, latency_total_s double")
    b = spark.createDataFrame([("y", 2.0, 512.25)], "stack string, latency_total_s double, peak_rss_mb double")
    u = union_runs(a, b)
    assert u.columns == ["stack", "latency_total_s", "peak_rss_mb"]
    got = {r["stack"]: r for r in u.select("stack", round_metric("latency_total_s", 3).alias("l"), "peak_rss_mb").collect()}
    assert got["x"]["l"] == 1.062 and got["x"]["peak_rss_mb"] is None


def test_stage_outliers_against_brute_force(spark, workdir):
    """Outliers of built runs, checked against a direct computation in Python.

    The runs are made up for the test: eleven ordinary ingest times and one slow one in
    stack a, a copied record whose older copy names another stack, a repeated event, an
    event without an end, an event without a run, a run without a record, a one-run
    stack and a stack whose runs all take the same time.
    """
    import statistics

    from ridgeline.plans.stages import runs_stage_outliers
    from ridgeline.schemas import RUN_FILES

    t0 = dt.datetime(2025, 1, 6, 12, 0, 0)
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    ingest = {f"a{i}": 10.0 + (i % 3) * 0.5 for i in range(11)}
    ingest["a11"] = 100.0
    ingest.update({"b0": 7.0, "c0": 4.0, "c1": 4.0, "c2": 4.0, "orphan": 500.0})
    stacks = {r: r[0] for r in ingest if r != "orphan"}
    files = [
        (f"res/{r}.json", f'{{"run_id":"{r}","stack":"{s}","latency_total_s":1}}', new)
        for r, s in stacks.items()
    ]
    files.append(("copy/a11.json", '{"run_id":"a11","stack":"b","latency_total_s":1}', old))
    events, eid = [], 0
    for r, d in ingest.items():
        events.append((eid, r, "ingest", t0, t0 + dt.timedelta(seconds=d), t0))
        eid += 1
    events.append(events[0])
    events.append((eid, "a0", "clean", t0, None, t0))
    events.append((eid + 1, None, "ingest", t0, t0 + dt.timedelta(seconds=900), t0))
    spark.createDataFrame(files, RUN_FILES).write.parquet(f"{workdir}/run_files.parquet")
    spark.createDataFrame(events, STAGE_EVENTS).write.parquet(f"{workdir}/stage_events.parquet")

    got = {
        (r["run_id"], r["stack"], r["stage"], r["n"], round(r["z_score"], 9))
        for r in runs_stage_outliers(spark, workdir).collect()
    }
    want = set()
    for s in "abc":
        values = {r: d for r, d in ingest.items() if stacks.get(r) == s}
        if len(values) < 2 or statistics.stdev(values.values()) == 0:
            continue
        mean, sd = statistics.mean(values.values()), statistics.stdev(values.values())
        for r, d in values.items():
            if abs(d - mean) / sd > 3:
                want.add((r, s, "ingest", len(values), round((d - mean) / sd, 9)))
    assert got == want
    assert {g[0] for g in got} == {"a11"}


def test_incomplete_runs_against_brute_force(spark, workdir):
    """Made-up events: a complete run, one without export, one whose clean event lost its
    end (and is delivered twice), one with a single open stage, and an event without a
    run."""
    from ridgeline.plans.stages import RUN_STAGES, stage_events_incomplete_runs

    t0 = dt.datetime(2025, 1, 6, 12, 0, 0)
    end = t0 + dt.timedelta(seconds=5)
    plan = {
        "full": [(s, end) for s in RUN_STAGES],
        "no_export": [(s, end) for s in RUN_STAGES[:-1]],
        "open_clean": [(s, None if s == "clean" else end) for s in RUN_STAGES],
        "lonely": [("setup", None)],
    }
    events, eid = [], 0
    for run, spans in plan.items():
        for stage, stop in spans:
            events.append((eid, run, stage, t0, stop, t0))
            eid += 1
    events.append(next(e for e in events if e[1] == "open_clean" and e[2] == "clean"))
    events.append((eid, None, "setup", t0, None, t0))
    spark.createDataFrame(events, STAGE_EVENTS).write.parquet(f"{workdir}/stage_events.parquet")

    got = {tuple(r) for r in stage_events_incomplete_runs(spark, workdir).collect()}
    want = set()
    for run, spans in plan.items():
        seen = {s for s, _ in spans}
        missing = [s for s in RUN_STAGES if s not in seen]
        open_ = [s for s in RUN_STAGES if any(st == s and e is None for st, e in spans)]
        if missing or open_:
            want.add((run, len(spans), ",".join(missing) or None, ",".join(open_) or None))
    assert got == want
    assert {g[0] for g in got} == {"no_export", "open_clean", "lonely"}
