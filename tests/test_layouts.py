"""CSV files of different layouts, and file names that Spark's readers pass over."""

from __future__ import annotations

import os

import pytest

from ridgeline.plans.trips import read_daily, trips_etl_layouts
from ridgeline.sources import files
from ridgeline.sources.layouts import csv_scan_layouts, file_headers


def write(folder, **texts):
    os.makedirs(folder, exist_ok=True)
    for name, text in texts.items():
        with open(f"{folder}/{name.replace('__', ' %')}.csv", "w") as file:
            file.write(text)
    return folder


def test_columns_are_matched_by_name(spark, workdir):
    folder = write(workdir, one="a,b\n1,2\n1,2\n", two__='b,"x,y",A2\n3,4,"5,"\n', three="a\n", four="﻿b,a\r\n6,7\r\n", five="")
    got = csv_scan_layouts(spark, folder, {"a": ["A2"], "b": []}, root=workdir).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("1", "2", "one.csv"), ("1", "2", "one.csv"), ("5,", "3", "two %.csv"), ("7", "6", "four.csv")
    ]
    assert file_headers(spark, folder).count() == 4


@pytest.mark.parametrize("header", ["b", "a,A2", "c,d"])
def test_missing_and_doubled_columns_fail(spark, workdir, header):
    write(workdir, good="a,b\n1,2\n", bad=f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="bad.csv"):
        csv_scan_layouts(spark, workdir, {"a": ["A2"], "b": []}, needed=["a"])


def test_trip_job_over_two_layouts(spark, workdir):
    write(
        f"{workdir}/in",
        yellow="VendorID,tpep_pickup_datetime,trip_distance,total_amount\n1,2016-01-01 10:00:00,2,3.5\n",
        green="trip_type,total_amount,trip_distance,lpep_pickup_datetime\n1,4.5,4,2016-01-01 11:00:00\n",
    )
    counts = trips_etl_layouts(spark, f"{workdir}/in", f"{workdir}/out")
    (day,) = read_daily(spark, f"{workdir}/out").collect()
    assert (counts.raw_rows, day.trips, day.avg_distance, day.revenue) == (2, 2, 3.0, 8.0)


def test_readers_of_one_layout_do_not_swap_columns(spark, workdir):
    write(workdir, one="a,b\n1,2\n", two="b,a\n3,4\n")
    rows, counts = files.csv_skip_malformed(spark, workdir, [("a", "int"), ("b", "int")])
    assert sorted(map(tuple, rows.collect())) == [(1, 2), (4, 3)] and tuple(counts.first()) == (2, 0)
    with pytest.raises(Exception, match="header"):
        files.csv_scan_infer(spark, workdir).collect()


def test_every_name_in_a_folder_is_listed(spark, workdir):
    os.makedirs(f"{workdir}/_deep/.er")
    for name in ("a.json", "_b.json", ".c.json", "_deep/.er/d e%20.json", "f.log"):
        with open(f"{workdir}/{name}", "w") as file:
            file.write(name)
    found = files.json_scan_recursive(spark, workdir).collect()
    assert sorted(r.path for r in found) == [".c.json", "_b.json", "_deep/.er/d e%20.json", "a.json"]
    assert all(r.content == r.path and r.modified_at for r in found)


def test_many_small_files_are_read_by_several_tasks(spark, workdir):
    for n in range(5000):
        with open(f"{workdir}/{n}.json", "w") as file:
            file.write(str(n))
    found = files.json_scan_recursive(spark, workdir)
    assert found.rdd.getNumPartitions() > 2
    assert sorted(int(r.content) for r in found.select("content").collect()) == list(range(5000))


def test_files_of_all_layouts_are_scanned_once(spark, workdir):
    for n in range(40):
        write(workdir, **{f"one{n}": f"a,b\n{n},x\n", f"two{n}": f"b,c,a\nx,,{n}\ny\n"})
    got = csv_scan_layouts(spark, workdir, {"a": [], "b": []}, root=workdir)
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    want = [(str(n), "x") for n in range(40)] * 2 + [(None, "y")] * 40
    assert sorted(((r.a, r.b) for r in got.collect()), key=str) == sorted(want, key=str)
