"""Trip cleaning, daily KPIs, zone enrichment and the trip reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import rows
from ridgeline.operators.cleaning import clean_trips, quarantine_trips
from ridgeline.operators.enrich import DuplicateKeyError, enrich_zones
from ridgeline.operators.kpis import trips_daily
from ridgeline.plans import trips as plan
from ridgeline.schemas import TRIP_RAW_COLUMNS, TRIPS_RAW

# Raw rows: a late-evening trip, unparseable values, a negative amount, a missing amount,
# an impossible date, the skipped spring clock-change hour, a negative distance with a
# drop-off before pick-up, and a NaN amount.
FIXTURE = [
    ("2016-03-01 00:00:00", "2016-03-01 00:10:00", "2.0", "10.50", "1", "2"),
    ("2016-03-01 23:59:59", "2016-03-02 00:20:00", "4.0", "20.25", "2", "1"),
    ("2016-03-01 12:00:00", "bad", "x", "0", "1", "99"),
    ("2016-03-02 08:00:00", "2016-03-02 08:05:00", "1.0", "-5.00", "1", "1"),
    ("2016-03-02 09:00:00", "2016-03-02 09:05:00", "1.0", None, "1", "1"),
    ("2016-02-30 10:00:00", "2016-03-01 10:05:00", "1.0", "7.00", "1", "1"),
    ("2016-03-13 02:30:00", "2016-03-13 03:40:00", None, "8.00", "99", "2"),
    ("2016-04-01 06:00:00", "2016-04-01 05:00:00", "-1.5", "3.00", None, "2"),
    ("2016-04-01 07:00:00", "2016-04-01 07:30:00", "3.0", "NaN", "2", "2"),
]


def raw_frame(spark, fixture=FIXTURE):
    data = [
        ("1", p, d, "1", dist, pu, do, amt, "yellow/2016/03/a.csv")
        for p, d, dist, amt, pu, do in fixture
    ]
    return spark.createDataFrame(data, TRIPS_RAW)


def zones_frame(spark):
    return spark.createDataFrame(
        [(1, "North", "Harbour", "x"), (2, "South", "Airport", "y")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )


def test_clean_keeps_rows_with_pickup_and_non_negative_amount(spark):
    clean = clean_trips(raw_frame(spark))
    assert clean.count() == 5
    got = rows(clean, "pickup_ts", "trip_distance", "total_amount", "PULocationID")
    assert (dt.datetime(2016, 3, 13, 2, 30), None, 8.0, 99) in got
    assert (dt.datetime(2016, 3, 1, 12, 0), None, 0.0, 1) in got


def test_clock_change_hour_stays_as_written_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        clean = clean_trips(raw_frame(spark))
        got = [r["pickup_ts"] for r in clean.collect()]
        assert dt.datetime(2016, 3, 13, 2, 30) in got
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_daily_kpis_match_the_hand_computed_table(spark):
    daily = trips_daily(clean_trips(raw_frame(spark)))
    got = rows(daily, "day", "trips", "avg_distance", "revenue", "y", "m")
    assert got == [
        (dt.datetime(2016, 3, 1), 3, 3.0, 30.75, "2016", "03"),
        (dt.datetime(2016, 3, 13), 1, None, 8.0, "2016", "03"),
        (dt.datetime(2016, 4, 1), 1, -1.5, 3.0, "2016", "04"),
    ]


def test_quarantine_gives_first_failing_rule_and_completes_the_clean_rows(spark):
    raw = raw_frame(spark)
    q = quarantine_trips(raw)
    reasons = sorted(r["reason"] for r in q.collect())
    assert reasons == ["bad_amount", "bad_amount", "bad_pickup", "negative_amount"]
    assert q.count() + clean_trips(raw).count() == raw.count()


def test_etl_writes_partitions_and_records_stage_counts(spark, workdir):
    out = os.path.join(workdir, "daily")
    counts = plan.trips_etl(raw_frame(spark), out)
    assert (counts.raw_rows, counts.clean_rows, counts.daily_rows) == (9, 5, 3)
    visible = lambda d: sorted(n for n in os.listdir(d) if not n.startswith((".", "_")))
    assert visible(out) == ["y=2016"]
    assert visible(os.path.join(out, "y=2016")) == ["m=03", "m=04"]
    back = plan.read_daily(spark, out)
    assert dict(back.dtypes)["m"] == "string"
    first = rows(back)
    plan.trips_etl(raw_frame(spark), out)
    assert rows(plan.read_daily(spark, out)) == first


def test_zone_enrichment_keeps_every_trip(spark):
    enriched = enrich_zones(clean_trips(raw_frame(spark)), zones_frame(spark))
    assert enriched.count() == 5
    got = enriched.agg(
        F.count_if(F.col("pickup_borough").isNull()).alias("no_pu"),
        F.count_if(F.col("dropoff_borough").isNull()).alias("no_do"),
    ).first()
    assert (got["no_pu"], got["no_do"]) == (2, 1)


def test_zone_lookup_with_repeated_id_fails(spark):
    dup = zones_frame(spark).unionByName(zones_frame(spark).limit(1))
    with pytest.raises(DuplicateKeyError):
        enrich_zones(clean_trips(raw_frame(spark)), dup)


def test_small_lookup_is_broadcast(spark):
    enriched = enrich_zones(clean_trips(raw_frame(spark)), zones_frame(spark))
    plan_text = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_text or "BroadcastExchange" in plan_text


def test_duplicate_rows_counts_copies_with_null_equal_to_null(spark):
    raw = raw_frame(spark)
    doubled = raw.unionByName(raw.filter(F.col("total_amount").isNull()))
    dups = (
        doubled.groupBy(*TRIP_RAW_COLUMNS, "source_file")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    assert dups.count() == 1
    assert dups.first()["copies"] == 2


def test_results_do_not_depend_on_partitioning(spark):
    raw = raw_frame(spark)
    one = rows(trips_daily(clean_trips(raw.repartition(1))))
    many = rows(trips_daily(clean_trips(raw.repartition(7))))
    assert one == many


def test_stage_views_expose_each_stage_to_sql(spark):
    plan.stage_views(spark, raw_frame(spark), prefix="t")
    counts = spark.sql(
        "SELECT (SELECT count(*) FROM t_raw) AS r, (SELECT count(*) FROM t_clean) AS c, (SELECT count(*) FROM t_daily) AS d"
    ).first()
    assert (counts["r"], counts["c"], counts["d"]) == (9, 5, 3)


def test_only_rows_that_repeat_are_compared_whole(spark, workdir):
    columns = [*TRIP_RAW_COLUMNS, "source_file"]
    rows = [("1",) * 9, ("1",) * 9, ("2",) * 9, (None, "1", *"abcdef", "x"), (None, "1", *"abcdef", "x"), ("1", None, *"abcdef", "x")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{workdir}/trips.parquet")
    found = plan.trips_duplicate_rows(spark, workdir)
    assert Counter(tuple(r) for r in found.collect()) == {("1",) * 9 + (2,): 1, (None, "1", *"abcdef", "x", 2): 1}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
