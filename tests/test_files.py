"""File sources and sinks on small files written by the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from frames import rows
from ridgeline.plans import trips as plan
from ridgeline.sinks.files import write_csv_split, write_runs_json
from ridgeline.sources import files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,total_amount\n"


def trip_tree(root):
    write(f"{root}/yellow/2016/01/a.csv", HEADER + '1,2016-01-02 10:00:00,2016-01-02 10:10:00,1,1.5,1,2,10.0\n')
    write(f"{root}/yellow/2016/02/a.csv", HEADER + '1,2016-02-02 10:00:00,2016-02-02 10:10:00,1,2.5,1,2,"",\n'.replace(',\n', '\n'))
    write(f"{root}/yellow/2016/03/b.csv", HEADER + '2,2016-02-28 23:00:00,2016-03-01 00:10:00,1,,1,2,5.5\n')
    write(f"{root}/green/2016/01/c.csv", HEADER + '2,2016-01-05 10:00:00,2016-01-05 10:10:00,1,3.0,1,2,7.0\n')


def test_month_scan_reads_only_the_chosen_folders(spark, workdir):
    trip_tree(workdir)
    got = files.trips_scan_months(spark, workdir, "yellow", ["2016-01", "2016-03"])
    assert rows(got, "source_file", "service", "file_y", "file_m") == [
        ("yellow/2016/01/a.csv", "yellow", "2016", "01"),
        ("yellow/2016/03/b.csv", "yellow", "2016", "03"),
    ]
    scanned = got._jdf.queryExecution().executedPlan().toString()
    assert "yellow/2016/02" not in scanned and "green" not in scanned


def test_missing_month_folder_fails(spark, workdir):
    trip_tree(workdir)
    with pytest.raises(AnalysisException):
        files.trips_scan_months(spark, workdir, "yellow", ["2016-05"]).count()


def test_file_job_over_folders(spark, workdir):
    trip_tree(workdir)
    out = f"{workdir}/out"
    counts = plan.trips_etl_files(spark, [f"{workdir}/*/*/*"], out, workdir)
    assert (counts.raw_rows, counts.clean_rows, counts.daily_rows) == (4, 3, 3)


def test_reordered_header_fails_instead_of_swapping_values(spark, workdir):
    write(f"{workdir}/x/a.csv", "a,b\n1,2\n")
    write(f"{workdir}/x/b.csv", "b,a\n3,4\n")
    with pytest.raises(Exception):
        files.csv_scan_multi(spark, f"{workdir}/x").collect()


def test_skip_malformed_lines(spark, workdir):
    write(f"{workdir}/m/a.csv", "a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,11,x\n12,,\n")
    kept, counts = files.csv_skip_malformed(
        spark, f"{workdir}/m", [("a", "int"), ("b", "int"), ("c", "int")]
    )
    assert rows(kept) == [(1, 2, 3), (12, None, None)]
    c = counts.first()
    assert (c["kept"], c["skipped"]) == (2, 3)


def test_input_volume_is_decimal_gigabytes(spark, workdir):
    trip_tree(workdir)
    total = sum(
        os.path.getsize(os.path.join(d, n))
        for d, _, ns in os.walk(workdir)
        for n in ns
        if n.endswith(".csv")
    )
    r = files.input_volume(spark, workdir, "*.csv").first()
    assert (r["files"], r["bytes"]) == (4, total)
    assert r["volume_gb"] == total / 1e9


def test_json_tree_scan_finds_files_at_any_depth(spark, workdir):
    write(f"{workdir}/runs/a/b/1.json", json.dumps({"stack": "a", "latency_total_s": 1}))
    write(f"{workdir}/runs/2.json", '{"stack":')
    write(f"{workdir}/runs/notes.log", "x")
    got = files.json_scan_recursive(spark, f"{workdir}/runs")
    assert sorted(r["path"] for r in got.collect()) == ["2.json", "a/b/1.json"]


def test_run_json_store_appends_and_keeps_nulls(spark, workdir):
    df = spark.createDataFrame(
        [("r1", "a", None), ("r2", "b", 2.0)], "run_id string, stack string, latency_total_s double"
    )
    out = f"{workdir}/store"
    write_runs_json(df, out)
    write_runs_json(df, out)
    back = spark.read.schema("run_id string, stack string, latency_total_s double, run_folder string").json(out)
    assert back.count() == 4
    text = open(next(
        os.path.join(d, n) for d, _, ns in os.walk(f"{out}/run_folder=r1") for n in ns if n.endswith(".json")
    )).read()
    assert '"latency_total_s":null' in text


def test_run_json_store_has_one_plain_file_per_run_and_any_id(spark, workdir):
    ids = ["r1", "a/b:c=%41", "é ß", "", None]
    df = spark.createDataFrame([(i, 1.0) for i in ids], "run_id string, latency_total_s double")
    write_runs_json(df, f"{workdir}/store")
    names = [n for _, _, ns in os.walk(f"{workdir}/store") for n in ns]
    assert len(names) <= len(ids) and all(n.startswith("part-") and n.endswith(".json") for n in names)
    back = spark.read.schema("run_id string, latency_total_s double, run_folder string").json(f"{workdir}/store")
    found = {(r.run_id, r.run_folder) for r in back.collect()}
    assert found == {(i, i or None) for i in ids}


def test_csv_split_writes_header_only_file_for_empty_group(spark, workdir):
    df = spark.createDataFrame([("1gb", 1.0)], "dataset_group string, v double")
    paths = write_csv_split(df, workdir, "dataset_group", ["1gb", "10gb"])
    empty = spark.read.option("header", True).csv(paths["10gb"])
    assert empty.columns == ["dataset_group", "v"] and empty.count() == 0


def test_spark_inference_reads_times_as_wall_clock(spark, workdir):
    write(f"{workdir}/i/a.csv", "n,t,x\n1,2016-03-13 02:30:00,1.5\n2,2016-03-14 00:00:00,2\n")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = files.csv_scan_infer(spark, f"{workdir}/i")
        assert dict(df.dtypes) == {"n": "int", "t": "timestamp_ntz", "x": "double"}
        assert str(df.orderBy("n").first()["t"]) == "2016-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sampled_inference_widens_for_later_values(spark, workdir):
    write(f"{workdir}/s/a.csv", "n,v\n1,2\n2,3\n3,oops\n")
    df = files.csv_scan_sampled(spark, f"{workdir}/s", sample_rows=2)
    assert dict(df.dtypes) == {"n": "int", "v": "string"}
    assert rows(df) == [(1, "2"), (2, "3"), (3, "oops")]


def test_single_file_export_writes_one_sorted_file(spark, workdir):
    from ridgeline.sinks.files import write_single

    df = spark.createDataFrame([(3,), (1,), (2,)], "day int").repartition(3)
    write_single(df, f"{workdir}/one", ("day",))
    parts = [n for n in os.listdir(f"{workdir}/one") if n.endswith(".parquet")]
    assert len(parts) == 1
    assert [r["day"] for r in spark.read.parquet(f"{workdir}/one").collect()] == [1, 2, 3]


def test_month_rerun_replaces_only_its_partition(spark, workdir):
    from test_trips import raw_frame

    clean_root, out = f"{workdir}/clean", f"{workdir}/daily"
    plan.write_clean_by_month(raw_frame(spark), clean_root)
    assert plan.clean_months(spark, clean_root) == [("2016", "03"), ("2016", "04")]
    plan.trips_month_run(spark, clean_root, out, "2016", "04")
    april = os.listdir(f"{out}/y=2016/m=04")
    plan.trips_month_run(spark, clean_root, out, "2016", "03")
    plan.trips_month_run(spark, clean_root, out, "2016", "03")
    assert os.listdir(f"{out}/y=2016/m=04") == april
    back = plan.read_daily(spark, out)
    assert dict(back.dtypes)["y"] == "string"
    assert sorted(r["trips"] for r in back.collect()) == [1, 1, 3]


def test_run_report_fails_without_a_valid_record(spark, workdir):
    from ridgeline.operators.runs import parse_runs
    from ridgeline.plans.runs import NoValidRunsError, runs_report_job

    files_df = spark.createDataFrame(
        [("a.json", '{"stack":', None)], "path string, content string, modified_at timestamp"
    )
    with pytest.raises(NoValidRunsError):
        runs_report_job(parse_runs(files_df), f"{workdir}/report")


def test_run_report_writes_four_reports(spark, workdir):
    from test_runs import files_frame

    from ridgeline.operators.runs import parse_runs
    from ridgeline.plans.runs import runs_report_job

    paths = runs_report_job(parse_runs(files_frame(spark)), f"{workdir}/report")
    assert sorted(paths) == ["summary_10gb", "summary_1gb", "summary_all", "summary_stats"]
    all_rows = spark.read.option("header", True).csv(paths["summary_all"])
    assert all_rows.count() == 6
    texts = [n for n in os.listdir(paths["summary_all"]) if n.endswith(".csv")]
    assert len(texts) == 1
    first = open(os.path.join(paths["summary_all"], texts[0])).read().splitlines()
    assert first[0].startswith("dataset_group,stack,dataset") and first[1].startswith("10gb,a,")


def test_header_not_matching_the_declared_columns_fails(spark, workdir):
    write(f"{workdir}/h/a.csv", "a,b\n1,2\n")
    write(f"{workdir}/h/b.csv", "b,a\n3,4\n")
    with pytest.raises(Exception):
        files.csv_scan_multi(spark, f"{workdir}/h", columns=["a", "b"]).collect()
    ok = files.csv_scan_multi(spark, f"{workdir}/h/a.csv", columns=["a", "b"])
    assert rows(ok) == [("1", "2")]


def test_scan_leaves_the_file_names_in_the_jvm(spark, workdir, monkeypatch):
    """Fetching the names one by one takes longer than listing the files."""
    trip_tree(workdir)
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", lambda self: pytest.fail("names were fetched"))
    assert plan.read_trip_files(spark, workdir, workdir, recursive=True).count() == 4
    os.makedirs(f"{workdir}/none")
    with pytest.raises(FileNotFoundError):
        plan.read_trip_files(spark, f"{workdir}/none")


def test_trip_line_longer_than_the_parsers_buffer_is_read_whole(spark, workdir):
    vendor = "v" * (plan.LINE_BUFFER - 3) + '",",' + "w" * plan.LINE_BUFFER
    quoted = vendor.replace('"', '""')
    write(f"{workdir}/l/a.csv", HEADER + f'"{quoted}",,,,1.5,1,2,10.0\n2,,,,,,,7\n')
    got = plan.read_trip_files(spark, f"{workdir}/l")
    assert {(r.VendorID, r.total_amount) for r in got.collect()} == {(vendor, "10.0"), ("2", "7")}
