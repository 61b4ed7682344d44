"""Stream sources, per-batch jobs and checkpoint locations."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from grist.session import ensure_checkpoint_dir


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as an unbounded stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``<table>.parquet`` of ``data_dir``, a file or a folder of files, read as a stream."""
    path = os.path.join(data_dir, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    fs, jpath = hadoop_path(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return file_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return file_stream(spark, data_dir, schema, f"{table}.parquet", max_files_per_trigger)


# Version of the folder layout the jobs write. A job whose layout changes
# gets a new folder instead of resuming progress it cannot read.
LAYOUT_VERSION = 4


def job_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """Folder for one job over its sources, below the checkpoint folder.

    The same job over the same sources finds its earlier folder, and so its
    progress, as long as files were only added to them. If a file that it has
    seen was changed or removed, the job starts afresh in a new folder.
    """
    located = [hadoop_path(spark, source) for source in sources]
    names = [fs.makeQualified(path).toString() for fs, path in located]
    key = hashlib.sha1("\n".join(names).encode("utf-8")).hexdigest()[:16]
    base = os.path.join(ensure_checkpoint_dir(spark), "grist", f"layout-{LAYOUT_VERSION}", job, key)
    now = {name: version for fs, path in located for name, version in _versions(fs, path)}

    fs, records = hadoop_path(spark, os.path.join(base, "seen"))
    last = max((s.getPath().getName() for s in fs.listStatus(records)), default=None) if fs.exists(records) else None
    run = number = 0
    if last:
        run, number = (int(x) for x in last.removesuffix(".json").split("-"))
        seen = json.loads(spark.read.text(os.path.join(base, "seen", last)).first()[0])
        if any(now.get(name) != version for name, version in seen.items()):
            run += 1
    if not last or seen != now:
        out = fs.create(hadoop_path(spark, os.path.join(base, "seen", f"{run:06d}-{number + 1:06d}.json"))[1])
        out.write(bytearray(json.dumps(now).encode("utf-8")))
        out.close()
    return os.path.join(base, f"run-{run}")


def _versions(fs, path) -> list[tuple[str, str]]:
    """Name and version (size and time of change) of every data file below ``path``."""
    found = []
    files = fs.listFiles(path, True) if fs.exists(path) else None
    while files is not None and files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), f"{status.getLen()} {status.getModificationTime()}"))
    return found


def as_instant(ntz: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``), for watermarks."""
    ntz = F.col(ntz) if isinstance(ntz, str) else ntz
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return F.timestamp_micros(micros)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, jpath = hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(jpath)


def list_committed(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, str]]:
    """``(number, path)`` of committed sub-folders named ``<prefix><number>``, ascending."""
    fs, jpath = hadoop_path(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                number = int(name[len(prefix):])
            except ValueError:
                continue
            path = os.path.join(folder, name)
            if committed(spark, path):
                found.append((number, path))
    return sorted(found)


def start_batches(
    stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, name: str
) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its number to ``per_batch``."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query
