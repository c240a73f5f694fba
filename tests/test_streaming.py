"""Streaming daily KPIs with a stop and restart between two file deliveries."""

from __future__ import annotations

import os

from frames import rows
from ridgeline.operators.cleaning import clean_reviews, clean_trips
from ridgeline.operators.kpis import reviews_daily, trips_daily
from ridgeline.schemas import REVIEWS_RAW
from ridgeline.streaming import jobs
from test_reviews import FIXTURE as REVIEW_ROWS
from test_trips import raw_frame


def test_trip_stream_survives_a_restart_and_equals_the_batch_job(spark, workdir):
    raw = raw_frame(spark)
    source, out, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    raw.limit(4).write.parquet(f"{source}/wave1")
    jobs.start_trips_daily(spark, source, out, cp).awaitTermination()
    raw.subtract(raw.limit(4)).write.parquet(f"{source}/wave2")
    jobs.start_trips_daily(spark, source, out, cp).awaitTermination()
    jobs.start_trips_daily(spark, source, out, cp).awaitTermination()
    assert rows(jobs.read_trips_daily(spark, out)) == rows(trips_daily(clean_trips(raw)))


def test_review_stream_counts_each_review_once(spark, workdir):
    data = [(*r, "Books/2015/a.tsv") for r in REVIEW_ROWS]
    cols = "review_id string, review_date string, product_category string, star_rating string, verified_purchase string, helpful_votes string, product_id string, source_file string"
    df = spark.createDataFrame(data, cols)
    full = spark.createDataFrame([], REVIEWS_RAW).unionByName(df, allowMissingColumns=True)
    source, out, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    full.write.parquet(f"{source}/wave1")
    jobs.start_reviews_daily_dedup(spark, source, out, cp).awaitTermination()
    full.write.parquet(f"{source}/wave2")
    jobs.start_reviews_daily_dedup(spark, source, out, cp).awaitTermination()
    expected = reviews_daily(clean_reviews(full))
    assert rows(jobs.read_reviews_daily(spark, out)) == rows(expected)
    assert os.path.isdir(f"{cp}/state")


def test_stage_latency_stream_counts_repeats_once_and_takes_late_events(spark, workdir):
    import datetime as dt

    from ridgeline.operators.runs import stage_latency
    from ridgeline.schemas import STAGE_EVENTS

    t0 = dt.datetime(2025, 1, 6, 12, 0, 0)
    sec = lambda s: t0 + dt.timedelta(seconds=s)
    first = [(1, "r1", "setup", sec(0), sec(2), sec(3)), (2, "r1", "ingest", sec(2), sec(5), sec(6))]
    late = [(2, "r1", "ingest", sec(2), sec(5), sec(6)), (3, "r1", "export", sec(5), sec(9), sec(9000))]
    source, out, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    spark.createDataFrame(first, STAGE_EVENTS).write.parquet(f"{source}/a")
    jobs.start_stage_latency(spark, source, out, cp).awaitTermination()
    spark.createDataFrame(late, STAGE_EVENTS).write.parquet(f"{source}/b")
    jobs.start_stage_latency(spark, source, out, cp).awaitTermination()
    got = jobs.read_stage_latency(spark, out).first()
    want = stage_latency(spark.createDataFrame(first + late, STAGE_EVENTS)).first()
    assert got.asDict() == want.asDict()
    assert (got["n_events"], got["latency_total_s"], got["t_export_s"]) == (3, 9.0, 4.0)


def test_run_ingest_handles_each_file_once_and_quarantines_rejects(spark, workdir):
    import datetime as dt

    from ridgeline.schemas import RUN_FILES

    stamp = dt.datetime(2025, 2, 1)
    # Made-up result files for the test.
    wave1 = [("a/1.json", '{"run_id":"x","stack":"spark","latency_total_s":3.5}', stamp),
             ("a/2.json", '{"stack":', stamp)]
    wave2 = [("b/3.json", '{"run_id":"y","stack":"duckdb","latency_sec":7}', stamp)]
    source, out, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    runs_out, quarantine_out = f"{out}/runs", f"{out}/quarantine"
    spark.createDataFrame(wave1, RUN_FILES).write.parquet(f"{source}/w1")
    jobs.start_run_ingest(spark, source, runs_out, quarantine_out, cp).awaitTermination()
    spark.createDataFrame(wave2, RUN_FILES).write.parquet(f"{source}/w2")
    jobs.start_run_ingest(spark, source, runs_out, quarantine_out, cp).awaitTermination()
    jobs.start_run_ingest(spark, source, runs_out, quarantine_out, cp).awaitTermination()
    got = sorted((r["_file"], r["latency_total_s"]) for r in jobs.read_ingested_runs(spark, runs_out).collect())
    assert got == [("a/1.json", 3.5), ("b/3.json", 7.0)]
    rejected = [(r["_file"], r["verdict"]) for r in jobs.read_run_quarantine(spark, quarantine_out).collect()]
    assert rejected == [("a/2.json", "invalid_json")]
