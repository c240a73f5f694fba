"""Physical plans: one scan for the trip job, pruned columns, no Python in the plans."""

from __future__ import annotations

import re

from ridgeline.plans import latency, reviews, runs, stages, trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_kpis_read_only_the_needed_columns(spark, data_dir):
    daily = trips.trips_monthly_kpis(spark, f"{data_dir}/sf0.001")
    text = daily._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<tpep_pickup_datetime:string,trip_distance:string,total_amount:string>" in text


def test_trip_report_scans_the_table_once(spark, data_dir):
    text = plan_of(trips.trips_stage_row_counts(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan parquet") == 1


def test_no_report_evaluates_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in [
        trips.trips_zone_pair_counts(spark, root),
        trips.trips_top_pickup_zones_daily(spark, root),
        reviews.reviews_brand_ratings(spark, root),
        runs.runs_summary_stats(spark, root),
        latency.latency_ttest(spark, root),
    ]:
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    df = trips.trips_top_pickup_zones_daily(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_trip_job_over_files_scans_once_and_reads_three_columns(spark, workdir):
    import os

    from ridgeline.operators.cleaning import clean_trips
    from ridgeline.operators.kpis import trips_daily

    os.makedirs(f"{workdir}/yellow/2016/01")
    with open(f"{workdir}/yellow/2016/01/a.csv", "w") as f:
        f.write("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,total_amount\n")
        f.write("1,2016-01-02 10:00:00,2016-01-02 10:10:00,1,1.5,1,2,10.0\n")
    raw = trips.read_trip_files(spark, [workdir], workdir, recursive=True)
    text = trips_daily(clean_trips(raw))._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan csv") == 1
    assert "ReadSchema: struct<tpep_pickup_datetime:string,trip_distance:string,total_amount:string>" in text


def _exchanges_on(text: str, key: str) -> list[str]:
    """The plan lines just below each exchange that hashes on ``key`` alone."""
    lines = text.splitlines()
    single = re.compile(rf"Exchange hashpartitioning\({key}#\d+, \d+\)")
    return [lines[i + 1] for i, line in enumerate(lines) if single.search(line)]


def test_hot_keys_are_shuffled_only_as_partial_aggregates(spark, data_dir):
    """A run or review id holding a third of all rows must not send its raw rows to one
    task: every shuffle on that id alone carries partial aggregates."""
    root = f"{data_dir}/sf0.001"
    for df, key in [
        (stages.stage_latency_report(spark, root), "run_id"),
        (reviews.reviews_duplicates(spark, root), "review_id"),
        (stages.stage_events_incomplete_runs(spark, root), "run_id"),
    ]:
        below = _exchanges_on(plan_of(df), key)
        assert below, f"no shuffle on {key}"
        assert all("HashAggregate" in b and "partial_" in b for b in below)
