"""Latency quantiles kept over months, column types per file, and the study of a folder."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from ridgeline.operators.inference import types_by_file
from ridgeline.plans.latency import folder_study
from ridgeline.plans.runs import NoValidRunsError, add_latency_month, read_latency_months

RUN = "dataset_group string, stack string, latency_total_s double"


def test_quantiles_stay_within_one_percent_of_all_ranks(spark, workdir):
    draw, store = random.Random(5), f"{workdir}/months"
    seen, rows = {}, {}
    for month, size in (("2025-01", 9_000), ("2025-02", 5), ("2025-04", 20_000)):
        new = [("1gb", draw.choice(["a", "b"]), round(draw.lognormvariate(3, 1), 1)) for _ in range(size)]
        others = [("1gb", None, 1.0), ("1gb", "a", None), ("1gb", "a", float("nan")), ("1gb", "a", float("inf"))]
        for _ in range(2):  # the second time changes nothing
            add_latency_month(spark.createDataFrame(new + others, RUN), month, store)
        for _, stack, value in new:
            seen.setdefault(stack, []).append(value)
        for stack in {stack for _, stack, _ in new}:
            rows[month, stack] = sum(s == stack for _, s, _ in new), sorted(seen[stack])
    found = read_latency_months(spark, store).collect()
    assert {(r.month, r.stack) for r in found} == set(rows)
    for r in found:
        n_month, values = rows[r.month, r.stack]
        assert (r.n_month, r.n_total) == (n_month, len(values))
        for p, value in ((0.95, r.p95), (0.99, r.p99)):
            ranks = [n for n, v in enumerate(values, 1) if v == value]
            wanted = math.ceil(p * len(values))
            assert ranks[0] - 0.01 * len(values) <= wanted <= ranks[-1] + 0.01 * len(values)


def test_types_per_file(spark):
    rows = [
        ("f1", "1", "2015-02-28", None, "x"),
        ("f1", " 2 ", "", " ", "1"),
        ("f2", "3000000000", "2015-02-28", None, None),
        ("f3", "inf", "2015-02-28 10:00:00", None, "2"),
    ]
    found = types_by_file(spark.createDataFrame(rows, "source_file string, a string, b string, c string, d string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "bigint", 1, "f2", "double"),
        ("a", "double", 1, "f3", "double"),
        ("a", "int", 1, "f1", "double"),
        ("b", "date", 2, "f1", "string"),
        ("b", "timestamp_ntz", 1, "f3", "string"),
        ("c", "none", 3, "f1", "string"),
        ("d", "int", 1, "f3", "string"),
        ("d", "none", 1, "f2", "string"),
        ("d", "string", 1, "f1", "string"),
    ]


def test_study_of_a_folder(spark, workdir):
    import os

    os.makedirs(f"{workdir}/runs/_old")
    # made-up run records
    for n, (stack, seconds) in enumerate([("duckdb", 1), ("duckdb", 3), ("spark", 5), ("spark", 9), (" spark", 99)]):
        with open(f"{workdir}/runs/_old/_{n}.json", "w") as file:
            json.dump({"stack": stack, "latency_total_s": seconds}, file)
    (row,) = folder_study(spark, f"{workdir}/runs", f"{workdir}/out").collect()
    assert (row.n_a, row.mean_a, row.n_b, row.mean_b, row.faster, row.speedup) == (2, 2.0, 2, 7.0, "duckdb", 3.5)
    os.makedirs(f"{workdir}/none")
    with pytest.raises(NoValidRunsError):
        folder_study(spark, f"{workdir}/none", f"{workdir}/out2")


def test_run_records_with_odd_json(spark):
    from ridgeline.operators.runs import parse_runs, validate_run_files

    # made-up contents: text behind the document, a repeated key, NaN inside and outside of text
    contents = {
        "1.json": '{"stack":"a","latency_sec":1}]',
        "2.json": '{"stack":"a","latency_sec":1}}',
        "3.json": '{"stack":"a","latency_sec":1,"stack":"b"}',
        "4.json": '{"stack":"x: NaN, y","latency_sec":NaN,"dataset":"\\"Infinity","t_agg_s":-Infinity}',
        "5.json": '1,"e":2',
        "6.json": '{"stack":"a","latency_sec":1}\n',
    }
    files = spark.createDataFrame([*contents.items()], "path string, content string")
    verdicts = {r["_file"]: r.verdict for r in validate_run_files(files).collect()}
    assert [verdicts[f"{n}.json"] for n in range(1, 7)] == ["invalid_json"] * 2 + ["valid"] * 2 + ["invalid_json", "valid"]
    runs = {r["_file"]: r for r in parse_runs(files).collect()}
    assert runs["3.json"].stack == "b" and runs["3.json"].latency_total_s == 1.0
    assert (runs["4.json"].stack, runs["4.json"].dataset) == ("x: NaN, y", '"Infinity')
    assert runs["4.json"].latency_total_s is None and runs["4.json"].t_agg_s is None


def test_a_merge_writes_only_folders_with_changed_runs(spark, workdir):
    from ridgeline.plans.runs import UPSERT_COLUMNS, read_upserted, upsert_latest

    kinds = {"timestamp": "timestamp", "latency_total_s": "double", "volume_gb_disk": "double"}
    kinds |= {"throughput_gb_min": "double", "peak_rss_mb": "double", "modified_at": "timestamp"}
    columns = [*UPSERT_COLUMNS, "modified_at"]

    def runs(*rows):
        values = [
            tuple({"run_id": id, "_file": file, "latency_total_s": x, "modified_at": dt.datetime(2025, 1, day)}.get(c) for c in columns)
            for id, file, x, day in rows
        ]
        return spark.createDataFrame(values, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))

    target = f"{workdir}/runs"
    first = runs(*[(f"r{n}", "a", 1.0, 2) for n in range(500)], (None, "a", 1.0, 2))
    assert upsert_latest(first, target) == 64 and upsert_latest(first, target) == 0
    later = runs(("r1", "b", 2.0, 3), ("r2", "b", 3.0, 1), ("r3", "b", 4.0, 2), ("r3", "a", 5.0, 2))
    assert upsert_latest(later, target) in (1, 2)
    schema = first.selectExpr("*", "0 as bucket").schema
    found = {r.run_id: r.latency_total_s for r in read_upserted(spark, target, schema).collect()}
    assert len(found) == 500 and [found[f"r{n}"] for n in range(4)] == [1.0, 2.0, 1.0, 4.0]
