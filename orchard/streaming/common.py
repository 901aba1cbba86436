"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orchard.session import scratch_path
from orchard.sources.tables import table, table_path


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes the versions of its table."""
    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = scratch_path(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/table")


def table_stream(spark: SparkSession, root: str, name: str, source: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``: either every file under
    ``source`` or the table itself, be it one file or a folder of part files."""
    schema = table(spark, root, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # a pattern may match a single file, which a plain path of a stream may not be
    return reader.load(source or f"{table_path(root, name)[:-1]}[t]")


def run_to_end(df: DataFrame, paths: StreamPaths, write_batch: Callable[[DataFrame, int], None],
               mode: str = "complete") -> None:
    """Process everything available now, then stop."""
    query = (df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


class Versions:
    """A result table that is written anew after each batch. Each version has a
    folder of its own below one path, and readers take the latest complete one, so
    they find a whole table at any time, also after a crash. Of the versions that a
    run writes, the last two stay."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.made = spark, path, []

    def _file_system(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The latest version, or the latest of an earlier batch; None if there is none."""
        files, marks = self._file_system(f"{self.path}/version-*/_SUCCESS")
        folders = {found.getPath().getParent().getName() for found in files.globStatus(marks) or []}
        if before is not None:
            folders = {f for f in folders if int(f.split("-")[1]) < before}
        return self.spark.read.parquet(f"{self.path}/{max(folders)}") if folders else None

    def write(self, rows: DataFrame, number: int) -> None:
        """Writes version ``number``; a batch that is run again may write it once more."""
        path = f"{self.path}/version-{number:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        self.made.append(path)
        if len(self.made) > 2:
            files, folder = self._file_system(self.made.pop(0))
            files.delete(folder, True)

    def result(self, like: DataFrame) -> DataFrame:
        """The latest version; empty if no row has arrived yet."""
        found = self.latest()
        return self.spark.createDataFrame([], like.schema) if found is None else found
