"""Compaction of batch outputs: same rows for readers, each key stored once."""

from __future__ import annotations

from ridgeline.streaming.changelog import ChangelogWriter, compact, read_latest

SCHEMA = "k string, v int"


def test_compaction_keeps_the_latest_rows_and_later_batches_update_them(spark, workdir):
    out = f"{workdir}/changes"
    write = ChangelogWriter(out)

    def current():
        return sorted(tuple(r) for r in read_latest(spark, out, SCHEMA, ["k"]).collect())

    def stored(folder):
        return sorted(tuple(r) for r in spark.read.parquet(folder).select("k", "v").collect())

    write(spark.createDataFrame([("a", 9), ("b", 1)], SCHEMA), 0)
    write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert current() == [("a", 2), ("b", 1)]
    assert stored(compact(spark, out, SCHEMA, ["k"])) == current() == [("a", 2), ("b", 1)]
    assert stored(compact(spark, out, SCHEMA, ["k"])) == current()
    write(spark.createDataFrame([("b", 0), ("c", 5)], SCHEMA), 2)
    assert current() == [("a", 2), ("b", 0), ("c", 5)]
    assert stored(compact(spark, out, SCHEMA, ["k"])) == current()


def test_a_batch_of_many_small_partitions_is_stored_in_few_files(spark, workdir):
    batch = spark.range(100).selectExpr("string(id) as k", "int(id) as v").repartition(60)
    ChangelogWriter(f"{workdir}/changes")(batch, 0)
    files = spark.read.parquet(f"{workdir}/changes").inputFiles()
    assert len(files) <= spark.sparkContext.defaultParallelism
    assert read_latest(spark, f"{workdir}/changes", SCHEMA, ["k"]).count() == 100
