import pytest
from pyspark.sql import functions as F

from orchard.plans import contacts, cytometry, photos
from orchard.streaming import contacts as sc
from orchard.streaming import cytometry as sy
from orchard.streaming import photos as sp
from orchard.streaming.common import StreamPaths, Versions
from tests.conftest import rows_of


def _split_files(spark, root, name, tmp_path, parts=4):
    """Spread a table over several files, shuffled, so it arrives in batches."""
    out = str(tmp_path / f"{name}-parts")
    spark.read.parquet(f"{root}/{name}.parquet").orderBy(F.rand(7)).repartition(parts) \
        .write.parquet(out)
    return out


@pytest.mark.parametrize("job,batch,name", [
    (sp.locality_photo_counts_stream, photos.locality_photo_counts, "photos"),
    (sp.photo_sessions_stream, photos.photo_sessions, "photos"),
    (sy.researcher_measurement_counts_stream, cytometry.researcher_measurement_counts, "measurements"),
    (sc.maintain_contacts_stream, contacts.maintain_contacts, "contact_commands"),
])
def test_stream_equals_batch_and_restarts(spark, sf0001, tmp_path, job, batch, name):
    src = _split_files(spark, sf0001, name, tmp_path)
    paths = StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    first = rows_of(job(spark, sf0001, paths, source=src, files_per_batch=1))
    want = rows_of(batch(spark, sf0001))
    assert first == want
    # a restart over the same input must not count anything twice
    assert rows_of(job(spark, sf0001, paths, source=src, files_per_batch=1)) == want


def test_stream_reads_table_file(spark, sf0001):
    got = rows_of(sp.locality_photo_counts_stream(spark, sf0001))
    assert got == rows_of(photos.locality_photo_counts(spark, sf0001))


@pytest.mark.parametrize("job,batch,name", [
    (sp.locality_photo_counts_stream, photos.locality_photo_counts, "photos"),
    (sp.photo_sessions_stream, photos.photo_sessions, "photos"),
    (sy.researcher_measurement_counts_stream, cytometry.researcher_measurement_counts, "measurements"),
    (sc.maintain_contacts_stream, contacts.maintain_contacts, "contact_commands"),
])
@pytest.mark.parametrize("rows", ["all", "none"])
def test_stream_reads_tables_that_are_folders(spark, sf0001, tmp_path, job, batch, name, rows):
    root = tmp_path / "tables"
    for other in ("photos", "places", "measurements", "experiments", "contact_commands", "contact_book_lines"):
        df = spark.read.parquet(f"{sf0001}/{other}.parquet")
        df = df.limit(0) if rows == "none" and other == name else df
        df.repartition(3).write.parquet(f"{root}/{other}.parquet")
    assert rows_of(job(spark, str(root))) == rows_of(batch(spark, str(root)))


def test_versions_pass_over_unfinished_ones(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "table"))
    assert versions.latest() is None
    for number in range(4):
        versions.write(spark.range(number + 1), number)
    (tmp_path / "table" / "version-000000000009-unfinished").mkdir()
    assert versions.latest().count() == 4 and versions.latest(before=3).count() == 3
    assert versions.latest(before=2) is None and len(list((tmp_path / "table").iterdir())) == 3


def test_a_batch_run_again_counts_once(spark, sf0001, tmp_path):
    """A crash after the stops were written, before the batch was marked as done."""
    src = _split_files(spark, sf0001, "photos", tmp_path)
    paths = StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    want = rows_of(sp.photo_sessions_stream(spark, sf0001, paths, source=src, files_per_batch=1))
    last = max((int(p.name) for p in (tmp_path / "ckpt" / "commits").iterdir() if p.name.isdigit()))
    for mark in (str(last), f".{last}.crc"):
        (tmp_path / "ckpt" / "commits" / mark).unlink(missing_ok=True)
    assert rows_of(sp.photo_sessions_stream(spark, sf0001, paths, source=src, files_per_batch=1)) == want
