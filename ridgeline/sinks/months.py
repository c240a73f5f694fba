"""A table in monthly parts of which single months are replaced, always read as a whole state.

Each run writes into a folder of its own. Its last step adds a record that says which run holds
each month now, and which runs belong to the state; readers follow the latest record. A run that
fails or is stopped adds none, so readers keep the earlier state, and months that did not change
are never written again. One run at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE = "number bigint, runs array<string>, months map<string,string>"


@dataclass
class State:
    """Number of the last record, all runs so far and the run that holds each month ('YYYY-MM')."""

    number: int = 0
    runs: list[str] = field(default_factory=list)
    months: dict[str, str] = field(default_factory=dict)


def new_run() -> str:
    """A name for the folder of one run below the table."""
    return f"run-{uuid.uuid4().hex}"


def current_state(spark: SparkSession, root: str) -> State:
    """The state that readers see; an empty one before the first run."""
    try:
        last = spark.read.schema(STATE).parquet(f"{root}/states").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return State()
        raise
    return State(*last) if last else State()


def publish_run(spark: SparkSession, root: str, before: State, run: str, months: Mapping[str, bool]) -> None:
    """Makes ``run`` part of the state. ``months`` are those it changed, false if now empty."""
    kept = {month: holder for month, holder in before.months.items() if month not in months}
    kept |= {month: run for month, filled in months.items() if filled}
    record = spark.createDataFrame([(before.number + 1, [*before.runs, run], kept)], STATE)
    record.coalesce(1).write.mode("append").parquet(f"{root}/states")


def read_months(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the current state, without the columns ``y`` and ``m`` of the folders."""
    months = current_state(spark, root).months
    paths = [f"{root}/{run}/months/y={month[:-3]}/m={month[-2:]}" for month, run in sorted(months.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
