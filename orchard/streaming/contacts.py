"""The contact table kept current while commands stream in.

The stream's state is, per key, the "latest event" maxima of the replay
(latest add, latest delete, latest value of each field).  Maxima do not
depend on arrival order, so commands arriving in any batches still take
effect in seq order.  After each batch the maxima of all touched keys are
merged with those of the loaded book and the contact table gets a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import contacts as K
from orchard.sources.tables import table
from orchard.streaming.common import StreamPaths, Versions, run_to_end, table_stream


def maintain_contacts_stream(spark: SparkSession, root: str, paths: StreamPaths | None = None,
                             source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "contacts-stream")
    exprs = K.state_exprs()
    book = K.book_events(K.validate(K.blocks_of(table(spark, root, "contact_book_lines"))))
    book_state = (book.withColumn("lname", F.lower("name")).groupBy("lname", "birthday")
                  .agg(*[F.max(e).alias(n) for n, e in exprs.items()]))
    commands = table_stream(spark, root, "contact_commands", source, files_per_batch)
    events = K.command_events(K.parse_commands(commands)).withColumn("lname", F.lower("name"))
    state = events.groupBy("lname", "birthday").agg(*[F.max(e).alias(n) for n, e in exprs.items()])

    versions = Versions(spark, paths.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = (batch.unionByName(book_state).groupBy("lname", "birthday")
                  .agg(*[F.max(n).alias(n) for n in exprs]))
        present = merged.select("birthday", *K.state_columns()).filter("present")
        versions.write(present.select(*K.CONTACT_COLUMNS), batch_id + 1)

    if versions.latest() is None:
        versions.write(K.replay(book), 0)  # the loaded book
    run_to_end(state, paths, write)
    return versions.latest()
