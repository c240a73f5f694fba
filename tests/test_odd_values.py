"""Values and settings that must not change, lose or stop a job's output. All made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import rows
from ridgeline.functions.parse import exact_avg, exact_sum
from ridgeline.operators.runs import parse_runs, validate_run_files
from ridgeline.plans import latency, reviews, runs, trips
from ridgeline.schemas import TRIPS_RAW
from ridgeline.sinks.files import write_csv, write_partitioned, write_runs_json
from ridgeline.sources.files import csv_scan_multi, with_relative_path


def trip(pickup="2016-03-13 01:30:00", dropoff="2016-03-13 03:30:00", amount="5", file="yellow/2016/03/a.csv"):
    return ("1", pickup, dropoff, "1", "2.5", "7", "8", amount, file)


def trips_table(spark, workdir, *rows_):
    spark.createDataFrame(list(rows_), TRIPS_RAW).write.parquet(f"{workdir}/trips.parquet")
    return workdir


def run_files(spark, *contents):
    files = [(f"r/{n}.json", content, dt.datetime(2025, 1, 1)) for n, content in enumerate(contents)]
    return spark.createDataFrame(files, "path string, content string, modified_at timestamp")


def test_sums_of_huge_amounts(spark):
    df = spark.createDataFrame([("a", 1e31), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    got = df.groupBy("k").agg(exact_sum("v").alias("s"), exact_avg("v").alias("m"))
    assert rows(got) == [("a", 1e31, 5e30), ("b", 0.3, 0.15), ("c", None, None)]


def test_overwrite_replaces_everything_whatever_the_session_says(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for m in ("01", "02"):
            write_partitioned(spark.createDataFrame([(1, "2016", m)], "v int, y string, m string"), f"{workdir}/o")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [d for d in sorted(os.listdir(f"{workdir}/o/y=2016"))] == ["m=02"]


def test_a_folder_without_files_leaves_earlier_output_alone(spark, workdir):
    os.makedirs(f"{workdir}/none")
    trips.trips_etl(trips.raw_trips(spark, trips_table(spark, workdir, trip())), f"{workdir}/daily")
    with pytest.raises(FileNotFoundError):
        trips.trips_etl_files(spark, [f"{workdir}/none"], f"{workdir}/daily")
    assert trips.read_daily(spark, f"{workdir}/daily").count() == 1


def test_clean_input_has_an_empty_quarantine(spark, workdir):
    assert trips.trips_quarantine(spark, trips_table(spark, workdir, trip())).count() == 0


def test_a_short_source_path_is_no_failure(spark, workdir):
    assert trips.trips_late_rows(spark, trips_table(spark, workdir, trip(file="a.csv"), trip())).count() >= 1


def test_durations_ignore_clock_changes(spark, workdir):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        root = trips_table(spark, workdir, trip("2016-03-13 02:30:00", "2016-03-13 03:30:00"))
        assert trips._durations(spark, root).first()["duration_min"] == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_paths_with_blanks_and_signs(spark, workdir):
    os.makedirs(f"{workdir}/a b+c/d e")
    with open(f"{workdir}/a b+c/d e/f%.csv", "w") as f:
        f.write("v\n1\n")
    root = f"{workdir}/a b+c"
    df = with_relative_path(csv_scan_multi(spark, root, recursive=True), root)
    assert rows(df) == [("1", "d e/f%.csv")]


def test_which_files_hold_one_json_document(spark):
    good = '{"stack": "spark", "latency_sec": 1, "dataset": "x: NaN, y"}'
    files = run_files(spark, good, good + " xx", good + good, good + "," + good, "NaN", "", '{"stack": NaN, "latency_sec": -Infinity}')
    assert [v for _, v in rows(validate_run_files(files))] == [
        "valid", "invalid_json", "invalid_json", "invalid_json", "not_object", "invalid_json", "valid"
    ]
    assert sorted(r.dataset or "" for r in parse_runs(files).collect()) == ["", "x: NaN, y"]


def test_run_records_keep_microseconds_and_blanks(spark, workdir):
    record = '{"run_id": "a", "stack": " spark ", "latency_sec": 1, "timestamp": "2025-01-06T10:00:00.123456Z"}'
    parsed = parse_runs(run_files(spark, record))
    write_runs_json(parsed, f"{workdir}/json")
    back = spark.read.schema(parsed.schema).json(f"{workdir}/json")
    assert back.select(F.unix_micros("timestamp") % 1_000_000).first()[0] == 123456
    write_csv(parsed, f"{workdir}/csv")
    assert spark.read.option("header", True).csv(f"{workdir}/csv").first()["stack"] == " spark "


def test_the_report_reads_a_folder_tree(spark, workdir):
    os.makedirs(f"{workdir}/results/deep/er")
    for name, text in (("a", '{"stack": "spark", "latency_sec": 3}'), ("deep/er/b", "{")):
        with open(f"{workdir}/results/{name}.json", "w") as f:
            f.write(text)
    paths = runs.runs_report_from_folder(spark, f"{workdir}/results", f"{workdir}/report")
    assert spark.read.option("header", True).csv(paths["summary_all"]).count() == 1


def test_empty_and_missing_categories_stay_apart(spark, workdir):
    days = [(dt.date(2015, 1, 1), c, 1, 5.0, 1.0, "2015", "01") for c in ("", None, "=", "Books")]
    schema = "day date, category string, n_reviews long, avg_rating double, p_verified double, y string, m string"
    reviews.write_by_category(spark.createDataFrame(days, schema), f"{workdir}/r")
    assert [r[1] for r in rows(reviews.read_reviews_daily(spark, f"{workdir}/r"), "day", "category")] == [None, "", "=", "Books"]


def test_groups_with_zero_latency(spark, workdir):
    measures = ("volume_gb_disk", "t_ingest_s", "t_clean_s", "t_agg_s", "t_export_s", "latency_total_s")
    data = [(f"{n}", "1gb", stack, *[0.0 if stack == "spark" else 1.0] * 6) for n in range(2) for stack in ("spark", "duckdb")]
    schema = "_file string, dataset_group string, stack string, " + ", ".join(f"{m} double" for m in measures)
    spark.createDataFrame(data, schema).write.parquet(f"{workdir}/run_summary.parquet")
    assert latency.compare_stacks(spark, workdir).first()["speedup"] is None
    assert {r.share_agg for r in latency.stage_time_shares(spark, workdir).collect()} == {None, 1.0}
