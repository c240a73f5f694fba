"""The trip benchmark: staged runs equal the one-pass job, and every run leaves its record."""

from __future__ import annotations

import os

import numpy as np
from frames import rows
from pyspark.sql import functions as F

from ridgeline.functions.parse import DATETIME_PATTERN
from ridgeline.operators.runs import STAGES, validate_run_files
from ridgeline.plans.benchmark import BenchmarkInput, same_days, trips_campaign, trips_etl_staged
from ridgeline.plans.trips import raw_trips, read_daily, trips_etl
from ridgeline.sources.files import json_scan_recursive
from ridgeline.sources.processes import _held, peak_memory


def test_staged_run_equals_the_one_pass_job(spark, data_dir, workdir):
    raw = raw_trips(spark, f"{data_dir}/sf0.001")
    counts = trips_etl(raw, f"{workdir}/a")
    staged = trips_etl_staged(lambda: raw, f"{workdir}/b")
    for name in ("raw_rows", "clean_rows", "daily_rows"):
        assert staged[name] == getattr(counts, name)
    assert rows(read_daily(spark, f"{workdir}/a")) == rows(read_daily(spark, f"{workdir}/b"))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_staged_run_parses_each_pick_up_time_once(spark, data_dir, workdir, monkeypatch):
    frame, plans = type(spark.range(1)), []
    persist = frame.persist

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return persist(rows)

    monkeypatch.setattr(frame, "persist", seen)
    trips_etl_staged(lambda: raw_trips(spark, f"{data_dir}/sf0.001"), workdir)
    assert [text.count(DATETIME_PATTERN) for text in plans[:2]] == [0, 1]


def test_campaign_records_every_run(spark, data_dir, workdir):
    raw = raw_trips(spark, f"{data_dir}/sf0.001")
    inputs = {
        "empty": BenchmarkInput(lambda: raw.limit(0), 0.0),
        "all_10gb": BenchmarkInput(lambda: raw, 1.5),
    }
    records = trips_campaign(spark, inputs, workdir, repetitions=2).orderBy("timestamp").collect()
    assert [(r.dataset, r.repetition) for r in records] == [("empty", 1), ("all_10gb", 1), ("all_10gb", 2), ("empty", 2)]
    for r in records:
        stages = [r[f"t_{stage}_s"] for stage in STAGES]
        assert min(stages) >= 0 and sum(stages) <= r.latency_total_s + 0.005
        assert r.agrees and r.ok and r.peak_rss_mb > 100
        assert r.raw_rows == (raw.count() if r.dataset == "all_10gb" else 0)
    verdicts = validate_run_files(json_scan_recursive(spark, f"{workdir}/records"))
    assert {r.verdict for r in verdicts.collect()} == {"valid"}
    assert len(spark.read.option("header", True).csv(f"{workdir}/reports/summary_all").collect()) == 4
    assert os.path.isdir(f"{workdir}/reports/summary_10gb")


def test_changed_and_missing_days_do_not_agree(spark, data_dir, workdir):
    trips_etl(raw_trips(spark, f"{data_dir}/sf0.001"), workdir)
    daily = read_daily(spark, workdir)
    assert same_days(daily, daily)
    last = daily.agg(F.max("day")).first()[0]
    assert not same_days(daily, daily.where(F.col("day") < last))
    assert not same_days(daily, daily.withColumn("trips", F.col("trips") + (F.col("day") == last).cast("int")))


def test_peak_memory_sees_what_a_process_held_for_a_while(spark):
    def own():
        return {pid: held for _, pid, held in _held(os.getpid(), False)}[os.getpid()]

    peak_memory(spark, restart=True)
    before = own()
    held = np.ones(1 << 26)  # 512 MB, given back at once
    del held
    assert own() > before + (400 << 20)
    assert peak_memory(spark) > own()
