"""Laws of the trip job on generated raw rows, dirty values included."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import rows
from ridgeline.operators.cleaning import clean_trips, quarantine_trips
from ridgeline.operators.enrich import enrich_zones
from ridgeline.operators.inference import strict_trips
from ridgeline.operators.kpis import trips_daily
from ridgeline.operators.reconcile import reconcile, reconcile_verdict
from ridgeline.schemas import TRIPS_RAW

times = st.one_of(
    st.none(),
    st.sampled_from(["", "n/a", "2015-02-30 10:00:00", "2016-13-01 00:00:00", "0000-01-01 00:00:00",
                     "2016-03-13 02:30:00", " 2016-01-01 23:59:59"]),
    st.datetimes(min_value=dt.datetime(2014, 12, 1), max_value=dt.datetime(2016, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
)
numbers = st.one_of(
    st.none(),
    st.sampled_from(["", "x", "NaN", "inf", "-0.0", "0", "1e21", "-5.5", " 3.25"]),
    st.decimals(min_value=-100, max_value=1000, places=2, allow_nan=False).map(str),
)
ids = st.one_of(st.none(), st.sampled_from(["", "abc", " 12", "214", "0", "999"]), st.integers(1, 300).map(str))
row = st.tuples(times, times, numbers, numbers, ids, ids, st.sampled_from(["yellow/2016/01/a.csv", "green/2015/07/b.csv"]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data):
    full = [("1", p, d, "1", dist, pu, do, amt, src) for p, d, dist, amt, pu, do, src in data]
    return spark.createDataFrame(full, TRIPS_RAW)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_row_counts_are_conserved(spark, data):
    raw = frame(spark, data)
    clean = clean_trips(raw)
    n_clean = clean.count()
    assert n_clean + quarantine_trips(raw).count() == len(data)
    daily = trips_daily(clean)
    total = daily.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    assert total == n_clean
    flagged = strict_trips(raw).agg(F.count_if("_malformed"), F.count_if(~F.col("_malformed"))).first()
    assert flagged[0] + flagged[1] == len(data)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 6))
def test_daily_kpis_ignore_partitioning_and_time_zone(spark, data, parts):
    raw = frame(spark, data)
    base = rows(trips_daily(clean_trips(raw.repartition(1))))
    assert rows(trips_daily(clean_trips(raw.repartition(parts)))) == base
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows(trips_daily(clean_trips(raw))) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_a_result_reconciles_with_itself_and_lookups_keep_rows(spark, data):
    raw = frame(spark, data)
    daily = trips_daily(clean_trips(raw))
    diff = reconcile(daily, daily, ["day"], ["trips"], ["avg_distance", "revenue"])
    assert reconcile_verdict(diff).first()["passed"] is True
    zones = spark.createDataFrame(
        [(i, f"B{i % 5}", None if i % 7 == 0 else f"Z{i}") for i in range(1, 301)],
        "LocationID int, Borough string, Zone string",
    )
    clean = clean_trips(raw)
    assert enrich_zones(clean, zones).count() == clean.count()
