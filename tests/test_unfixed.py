"""Reports without reference SQL, checked against brute force on built rows and on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np

from ridgeline.operators.inference import with_sampled_types
from ridgeline.plans import latency, runs, trips


def test_approx_duration_quantiles_are_within_the_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r["y"], r["m"]): r for r in trips.trips_duration_quantiles_approx(spark, root).collect()}
    durations = trips._durations(spark, root).collect()
    by_month = {}
    for r in durations:
        by_month.setdefault((r["y"], r["m"]), []).append(r["duration_min"])
    assert set(approx) == set(by_month)
    for key, values in by_month.items():
        xs = np.sort(np.array(values))
        n = len(xs)
        assert approx[key]["n"] == n
        for name, p in (("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = approx[key][name]
            ranks = np.nonzero(xs == v)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n


def test_approx_latency_quantiles_are_sample_values(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    samples = latency.samples(spark, root).collect()
    got = latency.latency_quantiles_approx(spark, root).collect()
    for r in got:
        xs = np.sort([s["latency_total_s"] for s in samples if (s["dataset_group"], s["stack"]) == (r["dataset_group"], r["stack"])])
        assert r["n"] == len(xs)
        for name, p in (("p95", 0.95), ("p99", 0.99)):
            ranks = np.nonzero(xs == r[name])[0] + 1
            assert min(abs(ranks - math.ceil(p * len(xs)))) <= max(1, 0.01 * len(xs))


def test_stamped_runs_get_unique_ids_and_current_time(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    stamped = runs.runs_stamp(spark, root).collect()
    assert len(stamped) == runs.runs_parse(spark, root).count()
    assert len({r["run_id"] for r in stamped}) == len(stamped)
    assert all(r["ok"] is True and r["timestamp"] is not None for r in stamped)


def test_sampled_types_equal_full_inference_when_the_sample_holds_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    full = {r["column_name"]: r["inferred_type"] for r in trips.trips_infer_schema(spark, root).collect()}
    typed = trips.trips_infer_schema_sampled(spark, root)
    mapping = {"int": "int", "bigint": "bigint", "double": "double", "timestamp_ntz": "timestamp_ntz", "string": "string"}
    assert {c: t for c, t in typed.dtypes} == {c: mapping[t] for c, t in full.items()}
    assert typed.count() == trips.raw_trips(spark, root).count()


def test_outlier_trim_on_the_table_matches_a_plain_loop(spark, data_dir):
    import statistics

    root = f"{data_dir}/sf0.01"
    got = {(r["dataset_group"], r["stack"]): r for r in latency.latency_outlier_trim(spark, root).collect()}
    groups = {}
    for s in latency.samples(spark, root).collect():
        groups.setdefault((s["dataset_group"], s["stack"]), []).append(s["latency_total_s"])
    for key, xs in groups.items():
        rounds = 0
        while len(xs) >= 3:
            m, sd = statistics.mean(xs), statistics.stdev(xs)
            kept = [x for x in xs if abs(x - m) <= 3 * sd]
            if len(kept) == len(xs):
                break
            xs, rounds = kept, rounds + 1
        assert (got[key]["n_kept"], got[key]["rounds"]) == (len(xs), rounds)
        assert math.isclose(got[key]["mean"], statistics.mean(xs), rel_tol=1e-12)


def test_approx_duration_quantiles_on_built_rows(spark, workdir):
    from test_trips import raw_frame

    # One month with a heavy tail and repeated durations, plus odd rows (missing drop-off,
    # drop-off before pick-up, unparseable text) that must be left out.
    fixture = [
        (f"2016-05-01 10:{m:02d}:00", f"2016-05-01 11:{m:02d}:00" if m % 3 else f"2016-05-01 10:{m:02d}:30", "1.0", "5.0", "1", "2")
        for m in range(60)
    ] + [
        ("2016-05-02 10:00:00", None, "1.0", "5.0", "1", "2"),
        ("2016-05-02 10:00:00", "2016-05-02 09:00:00", "1.0", "5.0", "1", "2"),
        ("2016-05-02 10:00:00", "n/a", "1.0", "5.0", "1", "2"),
        ("2016-05-03 10:00:00", "2016-05-05 10:00:00", "1.0", "5.0", "1", "2"),
    ]
    raw_frame(spark, fixture).write.parquet(f"{workdir}/trips.parquet")
    got = trips.trips_duration_quantiles_approx(spark, workdir).first()
    values = sorted([60.0 if m % 3 else 0.5 for m in range(60)] + [2880.0])
    assert (got["y"], got["m"], got["n"]) == ("2016", "05", len(values))
    for name, p in (("p95", 0.95), ("p99", 0.99)):
        target = math.ceil(p * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == got[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def test_stamped_runs_on_built_files(spark, workdir):
    from test_runs import files_frame

    files_frame(spark).write.parquet(f"{workdir}/run_files.parquet")
    stamped = runs.runs_stamp(spark, workdir).collect()
    assert len(stamped) == 6
    assert len({r["run_id"] for r in stamped}) == 6
    assert {r["source_file"] for r in stamped} == {"r/1.json", "r/2.json", "r/3.json", "r/4.json", "r/5.json", "r/10.json"}


def test_sampled_types_widen_for_a_later_value(spark):
    from ridgeline.schemas import TRIPS_RAW

    rows_ = [("1", "2016-01-01 00:00:00", None, "2", "1.5", " 7", "abc", "3.0", "f.csv")] * 3
    rows_.append(("x", "n/a", "", "", "", "", "", "", "f.csv"))
    df = spark.createDataFrame(rows_, TRIPS_RAW).coalesce(1)
    typed = with_sampled_types(df, sample_rows=3)
    kinds = dict(typed.dtypes)
    assert kinds["VendorID"] == "string" and kinds["tpep_pickup_datetime"] == "string"
    assert kinds["passenger_count"] == "int" and kinds["total_amount"] == "double"
    assert [r.VendorID for r in typed.orderBy("VendorID").collect()] == ["1", "1", "1", "x"]
