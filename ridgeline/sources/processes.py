"""Memory held by the processes of a Spark session, on all of its machines (Linux)."""

from __future__ import annotations

import os
import socket
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HELD = "host string, pid long, bytes long"


def peak_memory(spark: SparkSession, restart: bool = False) -> int:
    """Bytes held by the driver, the executors and their child processes: the sum of each
    process's highest resident memory.

    Peaks count from the start of a process or from the last call with ``restart``, which
    begins new ones after it has read the old. Where the system forbids that, they go on
    counting from the start of the process. Executors are asked by one small task for each
    core of the session, so it should be idle.
    """
    jvm = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()
    driver = spark.createDataFrame([*_held(os.getpid(), restart), *_held(jvm, restart)], _HELD)
    return _executors(spark, restart).union(driver).groupBy("host", "pid").agg(F.max("bytes").alias("bytes")).agg(
        F.sum("bytes")
    ).first()[0]


def _executors(spark: SparkSession, restart: bool) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            pid, processes = os.getpid(), _processes()
            while processes[pid]["Name"] != "java":
                pid = int(processes[pid]["PPid"])
            host, pids, held = zip(*_held(pid, restart))
            yield pa.RecordBatch.from_arrays([pa.array(host), pa.array(pids), pa.array(held)], ["host", "pid", "bytes"])

    cores = spark.sparkContext.defaultParallelism
    return spark.range(0, cores, 1, cores).mapInArrow(ask, _HELD)


def _processes() -> dict[int, dict[str, str]]:
    """Status fields of every process of this machine."""
    found = {}
    for status in Path("/proc").glob("[0-9]*/status"):
        with suppress(FileNotFoundError, ProcessLookupError):  # it has ended in the meantime
            fields = (line.split(":", 1) for line in status.read_text().splitlines())
            found[int(status.parent.name)] = {name: value.strip() for name, value in fields}
    return found


def _held(root: int, restart: bool) -> list[tuple[str, int, int]]:
    """Host, id and highest resident bytes of a process and of all processes below it."""
    processes = _processes()
    family = [root]
    for parent in family:
        family += [pid for pid, fields in processes.items() if int(fields["PPid"]) == parent]
    if restart:
        for pid in family:
            with suppress(OSError):
                Path(f"/proc/{pid}/clear_refs").write_text("5")
    # a process that is ending has no memory left
    kilobytes = {pid: int(processes[pid].get("VmHWM", "0 kB").split()[0]) for pid in family}
    return [(socket.gethostname(), pid, 1024 * held) for pid, held in kilobytes.items()]
