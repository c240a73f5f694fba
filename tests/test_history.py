"""Versions of the daily trip KPIs, and latency before and after a new campaign."""

from __future__ import annotations

import pytest

from ridgeline.operators.cleaning import clean_trips
from ridgeline.operators.kpis import trips_daily
from ridgeline.plans.campaigns import add_campaign, latency_change
from ridgeline.plans.history import load_deliveries, read_history
from ridgeline.plans.runs import SUMMARY_COLUMNS, NoValidRunsError
from test_corrections import trips

KPIS = ["day", "trips", "avg_distance", "revenue"]
FEBRUARY = [("yellow/2016/02/a.csv", "2016-01-31", "1.5", "10"), ("yellow/2016/02/a.csv", "2016-02-01", None, "0.1")]
MARCH = [("green/2016/03/a.csv", "2016-02-01", "2.5", "0.2"), ("green/2016/03/b.csv", "2016-02-01", "2.5", "1e31")]
APRIL = [("green/2016/04/a.csv", "2016-02-01", "3.5", "-1"), ("green/2016/04/a.csv", "2016-04-01", "1", "0.3")]


def current(spark, out, as_of=None):
    rows = read_history(spark, out, as_of).where("replaced_by is null").select(*KPIS).collect()
    return sorted(map(tuple, rows))


def full_run(spark, *rows):
    return sorted(map(tuple, trips_daily(clean_trips(trips(spark, *rows))).select(*KPIS).collect()))


def test_the_report_can_be_read_as_of_any_delivery(spark, workdir):
    assert load_deliveries(trips(spark, *MARCH, *FEBRUARY), workdir) == ["2016/02", "2016/03"]
    before = sorted(map(tuple, read_history(spark, workdir).drop("replaced_by").collect()))
    assert load_deliveries(trips(spark, *APRIL, *MARCH), workdir) == ["2016/04"]
    assert load_deliveries(trips(spark, *APRIL), workdir) == []
    after = sorted(map(tuple, read_history(spark, workdir).drop("replaced_by").collect()))
    assert set(before) < set(after) and len(after) == 4
    assert current(spark, workdir) == full_run(spark, *FEBRUARY, *MARCH, *APRIL)
    assert current(spark, workdir, "2016/03") == full_run(spark, *FEBRUARY, *MARCH)
    assert current(spark, workdir, "2016/02") == full_run(spark, *FEBRUARY)
    with pytest.raises(ValueError, match="2015/01"):
        load_deliveries(trips(spark, ("a/2015/01/a.csv", "2015-01-01", "1", "1")), workdir)


def test_deliveries_without_a_path_or_rows(spark, workdir):
    assert load_deliveries(trips(spark), workdir) == [] and read_history(spark, workdir).count() == 0
    assert load_deliveries(trips(spark, (None, "2016-01-31", "1", "1"), ("x", "2016-01-31", "1", "1")), workdir) == ["/"]
    assert [(r.version, r.added_trips) for r in read_history(spark, workdir).collect()] == [(1, 2)]


def runs(spark, *rows):
    """Made-up runs from (file, stack, latency)."""
    values = [tuple({"_file": f, "dataset_group": "1gb", "stack": s, "latency_total_s": x}.get(c) for c in SUMMARY_COLUMNS) for f, s, x in rows]
    text = ("_file", "dataset_group", "stack", "dataset")
    return spark.createDataFrame(values, ", ".join(f"{c} {'string' if c in text else 'double'}" for c in SUMMARY_COLUMNS))


def test_known_files_are_no_new_runs(spark, workdir):
    old = runs(spark, ("a", "spark", 10.0), ("b", "spark", 12.0), (None, "spark", float("nan")), ("z", "duckdb", 0.0))
    new = runs(spark, ("b", "spark", 99.0), ("c", "spark", 20.0), ("d", "spark", 22.0), ("e", "duckdb", float("inf")))
    table = add_campaign(old, new, f"{workdir}/runs")
    assert {(r._file, r.campaign) for r in table.where("stack = 'spark'").collect()} == {
        ("a", "earlier"), ("b", "earlier"), (None, "earlier"), ("c", "new"), ("d", "new")
    }
    got = {r.stack: r for r in latency_change(table).collect()}
    assert (got["spark"].n_old, got["spark"].n_new, got["spark"].dof, got["spark"].significant) == (2, 2, 2, True)
    assert abs(got["spark"].t - 10 / 2**0.5) < 1e-9 and abs(got["spark"].ratio - 21 / 11) < 1e-9
    assert (got["duckdb"].n_old, got["duckdb"].n_new, got["duckdb"].ratio, got["duckdb"].t) == (1, 0, None, None)
    again = add_campaign(table.drop("campaign"), new, f"{workdir}/runs")
    assert again.count() == table.count() and again.where("campaign = 'new'").count() == 0
    with pytest.raises(NoValidRunsError):
        add_campaign(old, runs(spark), f"{workdir}/runs")
