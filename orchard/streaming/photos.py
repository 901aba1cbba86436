"""Photo counts per locality, and photographers' outings, kept current while photo
rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans.photos import merged_stops, place_localities_of, sessions_of, stops_of
from orchard.sources.tables import table
from orchard.streaming.common import StreamPaths, Versions, run_to_end, table_stream


def locality_photo_counts_stream(spark: SparkSession, root: str, paths: StreamPaths | None = None,
                                 source: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Tagged photos per locality; photos stream against the static place
    table.  The per-locality counts live in the stream's state, and the
    table below ``paths.output`` gets a new version after every batch."""
    paths = paths or StreamPaths.fresh(spark, "locality-counts-stream")
    places = place_localities_of(table(spark, root, "places")).select(
        "place_id", "locality_path", "locality")
    photos = table_stream(spark, root, "photos", source, files_per_batch).select("place_id", "tags")
    counts = (photos.filter(F.col("tags").isNotNull() & (F.col("tags") != ""))
              .join(places, "place_id")
              .groupBy("locality_path", "locality").agg(F.count(F.lit(1)).alias("photo_count")))
    versions = Versions(spark, paths.output)
    run_to_end(counts, paths, versions.write)
    return versions.result(counts)


def photo_sessions_stream(spark: SparkSession, root: str, paths: StreamPaths | None = None,
                          source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Every photographer's outings; a photo counts once and however late it comes,
    and may join two outings.

    The stream's state holds the ids of the photos seen. Each batch adds its new
    photos to a table of stops (owner, six hours, place), from which the outings are
    drawn. A batch that is run again starts from the stops of the batch before it."""
    paths = paths or StreamPaths.fresh(spark, "photo-sessions-stream")
    stops, sessions = Versions(spark, f"{paths.output}/stops"), Versions(spark, f"{paths.output}/sessions")
    photos = (table_stream(spark, root, "photos", source, files_per_batch)
              .select("photo_id", "owner", "date_taken", "place_id").dropDuplicates(["photo_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, earlier = stops_of(batch), stops.latest(before=batch_id)
        stops.write(arrived if earlier is None else merged_stops(earlier.unionByName(arrived)), batch_id)
        sessions.write(sessions_of(stops.latest()), batch_id)

    run_to_end(photos, paths, write, mode="append")
    return sessions.result(sessions_of(stops_of(table(spark, root, "photos"))))
