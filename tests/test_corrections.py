"""Corrected trip files: the result of a full run, with as little written as possible."""

from __future__ import annotations

import pytest

from ridgeline.operators.cleaning import clean_trips
from ridgeline.operators.kpis import trips_daily
from ridgeline.plans import corrections
from ridgeline.plans.corrections import load_trip_files, read_corrected_days
from ridgeline.plans.trips import DAILY_COLUMNS
from ridgeline.schemas import TRIP_RAW_COLUMNS
from ridgeline.sinks.months import current_state

RAW = ", ".join(f"{c} string" for c in [*TRIP_RAW_COLUMNS, "source_file"])


def trips(spark, *rows):
    """Made-up trips from (file, pick-up day, distance, amount)."""
    values = {"VendorID": "1", "passenger_count": "1", "PULocationID": "1", "DOLocationID": "2"}
    out = []
    for file, day, distance, amount in rows:
        row = values | {
            "tpep_pickup_datetime": day and f"{day} 10:00:00",
            "tpep_dropoff_datetime": day and f"{day} 10:10:00",
            "trip_distance": distance,
            "total_amount": amount,
        }
        out.append(tuple(row[c] for c in TRIP_RAW_COLUMNS) + (file,))
    return spark.createDataFrame(out, RAW)


A = [("a", "2016-01-31", "1.1", "10"), ("a", "2016-02-01", None, "0.1"), ("a", "2016-02-01", "2.2", "0.2")]
B = [("b", "2016-02-01", "3.3", "1e31"), ("b", "2016-03-05", "1", "5"), ("b", "bad", "1", "5")]
C = [("c", "2016-02-01", "0.7", "0.3"), ("c", "2016-04-01", "1", "-5")]


def same_as_full_run(spark, out, *rows):
    want = trips_daily(clean_trips(trips(spark, *rows))).select(*DAILY_COLUMNS).collect()
    assert sorted(map(tuple, read_corrected_days(spark, out).collect())) == sorted(map(tuple, want))


def test_files_replace_what_they_gave_before(spark, workdir):
    out = f"{workdir}/daily"
    assert load_trip_files(trips(spark, *A, *B), out) == ["2016-01", "2016-02", "2016-03"]
    same_as_full_run(spark, out, *A, *B)
    assert load_trip_files(trips(spark, *C), out) == ["2016-02"]
    same_as_full_run(spark, out, *A, *B, *C)
    # b comes without its trip of March, in a month that is then empty
    assert load_trip_files(trips(spark, B[0]), out) == ["2016-03"]
    same_as_full_run(spark, out, *A, B[0], *C)
    assert load_trip_files(trips(spark, B[0]), out) == []
    same_as_full_run(spark, out, *A, B[0], *C)
    # c comes without any rows
    assert load_trip_files(trips(spark), out, files=trips(spark, *C)) == ["2016-02"]
    same_as_full_run(spark, out, *A, B[0])


def test_readers_keep_the_earlier_days_when_a_load_fails(spark, workdir, monkeypatch):
    out = f"{workdir}/daily"
    load_trip_files(trips(spark, *A), out)
    before = current_state(spark, out)

    def fail(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "write_partitioned", fail)
        with pytest.raises(OSError):
            load_trip_files(trips(spark, *B), out)
    assert current_state(spark, out) == before
    same_as_full_run(spark, out, *A)
    # what the failed load has left behind does not count later on
    load_trip_files(trips(spark, *C), out)
    same_as_full_run(spark, out, *A, *C)


def test_an_empty_first_load(spark, workdir):
    assert load_trip_files(trips(spark), f"{workdir}/daily") == []
    assert read_corrected_days(spark, f"{workdir}/daily").count() == 0
