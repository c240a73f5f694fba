"""Records of job runs: stored after the run, valid, and added without changing earlier ones."""

from __future__ import annotations

import pytest

from ridgeline.operators.runs import parse_runs, validate_run_files
from ridgeline.plans.records import read_run_records, record_run
from ridgeline.sources.files import json_scan_recursive


def test_each_run_adds_one_valid_record(spark, workdir):
    store = f"{workdir}/records"
    counts = {"raw_rows": 5, "clean_rows": 4, "daily_rows": 2}
    first = record_run(spark, store, "trips", 1.23456, lambda: counts)
    before = read_run_records(spark, store).collect()
    second = record_run(spark, store, "reviews", 9.0, lambda: counts)

    def broken():
        raise RuntimeError("the job failed")

    with pytest.raises(RuntimeError):
        record_run(spark, store, "trips", 1.0, broken)
    after = {r["run_id"]: r for r in read_run_records(spark, store).collect()}
    assert set(after) == {first, second} and after[first] == before[0]
    row = after[first]
    assert (row["raw_rows"], row["clean_rows"], row["output_rows"]) == (5, 4, 2)
    assert (row["dataset"], row["stack"], row["volume_gb_disk"], row["ok"]) == ("trips", "spark", 1.235, True)
    files = json_scan_recursive(spark, store)
    assert [r["verdict"] for r in validate_run_files(files).collect()] == ["valid", "valid"]
    groups = {r["run_id"]: r["dataset_group"] for r in parse_runs(files).collect()}
    assert groups == {first: "1gb", second: "10gb"}
