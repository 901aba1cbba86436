"""Jobs run from the command line; their output is read back."""
import os

import pytest
from pyspark.sql import functions as F

from orchard.cli import main
from orchard.plans import contacts, cytometry, genes, photos, vectors


@pytest.fixture
def run(spark, tmp_path):
    def _run(job, source, *options):
        out = str(tmp_path / job)
        assert main([job, "--input", source, "--output", out, *options]) == 0
        return out
    return _run


def written(spark, folder, sep="\t"):
    return [tuple(r) for r in spark.read.csv(folder, sep=sep).collect()]


def shown(df, *columns):
    return [tuple(r) for r in df.select(*(F.col(c).cast("string") for c in columns or df.columns)).collect()]


@pytest.mark.parametrize("job, plan, columns", [
    ("top_localities", photos.top_localities, ["rank", "locality", "photo_count"]),
    ("top_locality_tags", photos.top_locality_tags, ["locality", "photo_count", "top_tags"]),
    ("cancer_type_counts", genes.cancer_type_counts, ["disease", "patient_count"])])
def test_ranked_reports_keep_their_order(spark, run, sf001, job, plan, columns):
    assert written(spark, run(job, sf001)) == shown(plan(spark, sf001).orderBy("rank"), *columns)


@pytest.mark.parametrize("job, plan, columns, sep", [
    ("locality_photo_counts", photos.locality_photo_counts, ["locality", "photo_count"], "\t"),
    ("researcher_measurement_counts", cytometry.researcher_measurement_counts, [], "\t"),
    ("classify_vectors", vectors.classify_vectors, [], ",")])
def test_tables_are_written_whole(spark, run, sf001, job, plan, columns, sep):
    assert sorted(written(spark, run(job, sf001), sep)) == sorted(shown(plan(spark, sf001), *columns))


def test_evaluation_is_one_sorted_file(spark, run, sf001):
    rows = written(spark, run("vector_classifier_evaluation", sf001), ",")
    want = vectors.vector_classifier_evaluation(spark, sf001).orderBy("label")
    assert [r[0] for r in rows] == [r[0] for r in shown(want, "label")]


def test_clusters(spark, run, sf0001):
    n_points = cytometry.gated_measurement_points(spark, sf0001).count()
    whole = written(spark, run("measurement_clusters", sf0001) + "/clusters")
    trimmed = written(spark, run("measurement_clusters_trimmed", sf0001))
    for rows in whole, trimmed:
        assert [int(r[0]) for r in rows] == sorted(int(r[0]) for r in rows)
    assert sum(int(r[1]) for r in whole) == n_points > sum(int(r[1]) for r in trimmed) > 0


def test_rules_come_from_written_gene_sets(spark, run, sf001):
    rules = written(spark, run("gene_rules", run("frequent_gene_sets", sf001)))
    confidence = [float(r[2]) for r in rules]
    assert confidence == sorted(confidence, reverse=True)
    assert len(rules) == genes.gene_rules(spark, sf001).count() > 0


@pytest.mark.parametrize("job, tables, sep", [
    ("locality_photo_counts", ["photos", "places"], "\t"),
    ("researcher_measurement_counts", ["measurements", "experiments"], ","),
    ("cancer_type_counts", ["patients", "gene_expression"], ",")])
def test_text_inputs_give_the_same_counts(spark, run, sf0001, tmp_path, job, tables, sep):
    for name in tables:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2)
        if sep == "\t":
            line = F.concat_ws(sep, *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns))
            df.select(line).write.text(f"{tmp_path}/text/{name}")
        else:
            df.write.option("header", True).csv(f"{tmp_path}/text/{name}")
    from_tables = written(spark, run(job, sf0001))
    assert sorted(written(spark, run(job, f"{tmp_path}/text", "--text"))) == sorted(from_tables) != []


def test_other_jobs_refuse_text(sf0001):
    with pytest.raises(SystemExit):
        main(["top_localities", "--input", sf0001, "--output", "unused", "--text"])


def test_contact_book_is_written_at_each_save(spark, run, tables_of, make_df):
    # contacts made up for the test
    book = make_df([(1, "name Ann Lee"), (2, "birthday 1-2-1990"), (3, "phone 0412 345 678")], "line_no long, line string")
    log = make_df([(1, "query name ann lee"), (2, "add name Bo Ray; birthday 3-4-1980"), (3, "save"),
                   (4, "delete Ann Lee; 1-2-1990"), (5, "query birthday 3-4-1980"), (6, "query name Ann Lee"), (7, "save"),
                   (8, "add name R2D2; birthday 3-4-1980")], "seq long, line string")
    root = tables_of(contact_book_lines=book, contact_commands=log)
    out = run("maintain_contacts", root)

    def names(folder):
        part, = (f for f in os.listdir(folder) if f.startswith("part-"))
        with open(f"{folder}/{part}", encoding="utf-8", newline="") as file:
            return [block.split("\r\n")[0] for block in file.read().strip().split("\r\n\r\n")]

    assert names(f"{out}/save-3/book") == ["Name: Ann Lee", "Name: Bo Ray"]
    assert names(f"{out}/save-7/book") == names(run("export_contact_blocks", root)) == ["Name: Bo Ray"]
    assert [r[0] for r in written(spark, f"{out}/save-3/lookups")] == ["1"]
    assert [(r[0], r[4]) for r in written(spark, f"{out}/save-7/lookups")] == [("1", "Ann Lee"), ("5", "Bo Ray"), ("6", None)]
    assert len(written(spark, f"{out}/rejections")) == 1
    assert [r.name for r in spark.read.parquet(f"{out}/contacts").collect()] == ["Bo Ray"]
    assert contacts.maintain_contacts(spark, root).count() == 1
