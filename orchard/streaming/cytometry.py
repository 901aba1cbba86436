"""Researcher measurement counts kept current while measurements stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans.cytometry import credit_researchers, is_valid
from orchard.sources.tables import table
from orchard.streaming.common import StreamPaths, Versions, run_to_end, table_stream


def researcher_measurement_counts_stream(spark: SparkSession, root: str,
                                         paths: StreamPaths | None = None,
                                         source: str | None = None,
                                         files_per_batch: int | None = None) -> DataFrame:
    """Valid counts per sample are the stream's state; after each batch the
    per-sample table (one row per sample) is credited to researchers of the
    static experiments table and the result table gets a new version."""
    paths = paths or StreamPaths.fresh(spark, "researcher-counts-stream")
    experiments = table(spark, root, "experiments")
    m = table_stream(spark, root, "measurements", source, files_per_batch)
    per_sample = (m.filter(is_valid()).groupBy("sample").agg(F.count(F.lit(1)).alias("n")))

    versions = Versions(spark, paths.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write(credit_researchers(batch, experiments), batch_id)

    run_to_end(per_sample, paths, write)
    return versions.result(credit_researchers(per_sample, experiments))
