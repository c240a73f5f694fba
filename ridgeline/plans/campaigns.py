"""New benchmark campaigns beside earlier ones: one run table, and what has changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.stats import latency_samples, ttest_ind
from ridgeline.plans.latency import BY, VALUE
from ridgeline.plans.runs import SUMMARY_COLUMNS, NoValidRunsError, runs_parse
from ridgeline.session import fresh_path, stored
from ridgeline.sinks.versions import publish
from ridgeline.sources.tables import read_table

EARLIER, NEW = "earlier", "new"


def add_campaign(summary: DataFrame, runs: DataFrame, out: str) -> DataFrame:
    """Publishes ``summary`` and the new ``runs`` at ``out`` as one table and returns it.

    Column ``campaign`` is 'earlier' or 'new'. A run whose ``_file`` the summary has already is
    the same run and does not come again. Fails when ``runs`` has no row.
    """
    if runs.isEmpty():
        raise NoValidRunsError("no valid run record found")
    new = runs.join(summary.select("_file"), "_file", "left_anti")
    both = summary.select(*SUMMARY_COLUMNS, F.lit(EARLIER).alias("campaign")).unionByName(
        new.select(*SUMMARY_COLUMNS, F.lit(NEW).alias("campaign"))
    )
    path = publish(summary.sparkSession, out, both.write.parquet)
    return summary.sparkSession.read.schema(both.schema).parquet(path)


def latency_change(runs: DataFrame) -> DataFrame:
    """Per size group and stack: mean latency in both campaigns, and a t-test between them.

    Infinite latencies are no samples. ``t`` is positive where the new runs are slower.
    """
    samples = latency_samples(runs, VALUE, BY).where(F.abs(VALUE) < float("inf"))
    test = ttest_ind(samples, VALUE, "campaign", NEW, EARLIER, BY)
    return test.select(
        *BY,
        F.col("n_b").alias("n_old"),
        F.col("mean_b").alias("mean_old"),
        F.col("n_a").alias("n_new"),
        F.col("mean_a").alias("mean_new"),
        F.try_divide("mean_a", "mean_b").alias("ratio"),
        "t",
        "dof",
        "p_value",
        "significant",
    )


def runs_campaign_change(spark: SparkSession, root: str) -> DataFrame:
    """Whether latency has changed between the runs of the summary and new result files."""
    runs = stored(runs_parse(spark, root), "parsed-runs")
    return latency_change(add_campaign(read_table(spark, root, "run_summary"), runs, fresh_path(spark, "campaigns")))
