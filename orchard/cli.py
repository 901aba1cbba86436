"""Command-line entry point: run one job on a tables folder, write its output.

    python -m orchard.cli JOB --input TABLES_DIR --output OUT_DIR [--master local[8]]
    python -m orchard.cli --list

Outputs replace earlier output at OUT_DIR.  Jobs without a dedicated writer
write their rows as tab-separated text. With --text, the input folder holds
text files (or folders of them) named after the tables instead of Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import contacts as K
from orchard.plans import contacts, cytometry, genes, images, photos, vectors
from orchard.session import build_session, checkpoint
from orchard.sources import text
from orchard.sources.tables import table
from orchard.streaming import contacts as contacts_stream
from orchard.streaming import cytometry as cytometry_stream
from orchard.streaming import photos as photos_stream


def _ordered_text(df: DataFrame, out: str, order, cols, sep="\t") -> None:
    text.write_delimited(text.in_order(df, *order).select(*cols), out, sep=sep)


def _fixed6(c: str):
    return F.format_string("%.6f", F.col(c)).alias(c)


def run_locality_counts(spark, src, out, read=table):
    df = photos.locality_counts_of(read(spark, src, "photos"), read(spark, src, "places"))
    text.write_delimited(df.select("locality", "photo_count"), out)


def run_top_localities(spark, src, out):
    _ordered_text(photos.top_localities(spark, src), out, ["rank"], ["rank", "locality", "photo_count"])


def run_top_locality_tags(spark, src, out):
    _ordered_text(photos.top_locality_tags(spark, src), out, ["rank"],
                  ["locality", "photo_count", "top_tags"])


def run_researcher_counts(spark, src, out, read=table):
    per_sample = cytometry.valid_counts_per_sample(read(spark, src, "measurements"))
    text.write_delimited(cytometry.credit_researchers(per_sample, read(spark, src, "experiments")), out)


def run_measurement_clusters(spark, src, out):
    # centres after every step are saved; a rerun resumes from the last step
    df = cytometry.measurement_clusters(spark, src, state_path=f"{out}/_state")
    _ordered_text(df, f"{out}/clusters", ["cluster_id"],
                  ["cluster_id", "n", *[_fixed6(m) for m in cytometry.MARKERS]])


def run_measurement_clusters_trimmed(spark, src, out):
    df = cytometry.measurement_clusters_trimmed(spark, src)
    _ordered_text(df, out, ["cluster_id"], ["cluster_id", "n", *[_fixed6(m) for m in cytometry.MARKERS]])


def run_cancer_type_counts(spark, src, out, read=table):
    df = genes.cancer_type_counts_of(read(spark, src, "patients"), read(spark, src, "gene_expression"))
    _ordered_text(df, out, ["rank"], ["disease", "patient_count"])


def run_frequent_gene_sets(spark, src, out):
    text.write_itemsets(genes.frequent_gene_sets(spark, src), out)


def run_gene_rules(spark, src, out):
    """``src`` is the folder of ragged itemset text the mining job wrote."""
    sets = text.read_itemsets(spark, src).withColumn("size", F.size("items"))
    from orchard.operators.itemsets import association_rules
    rules = association_rules(sets).select("antecedent", "consequent", "confidence")
    text.write_delimited(text.in_order(rules, F.col("confidence").desc(), "antecedent", "consequent"), out)


def run_classify_vectors(spark, src, out):
    text.write_delimited(vectors.classify_vectors(spark, src), out, sep=",")


def run_vector_evaluation(spark, src, out):
    text.write_delimited(text.in_order(vectors.vector_classifier_evaluation(spark, src), "label"), out, sep=",")


def _image_job(job):
    def run(spark, src, out):
        preds = job(spark, src)
        preds.write.mode("overwrite").parquet(f"{out}/predictions")
        preds = spark.read.parquet(f"{out}/predictions")
        report = images.labelled_report(preds, table(spark, src, "image_classes"))
        _ordered_text(report, f"{out}/report", ["label"],
                      ["label", "class_name", "precision", "recall", "f1", "support"])
    return run


def run_neural_network(spark, src, out):
    preds = images.neural_network_images(spark, src)
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    text.write_delimited(images.network_metrics_of(preds), f"{out}/metrics", header=True)


def _write_blocks(df: DataFrame, out: str) -> None:
    text.write_keyed_blocks(K.export_blocks(df), out)


def run_maintain_contacts(spark, src, out):
    """Final table, plus at every save the book and the lookup report as of
    that save; rejected records are written, not loaded. The log is replayed
    once: a save picks the contacts' versions that were current then."""
    parsed = contacts.parse_contact_commands(spark, src)
    versions = checkpoint(contacts.contact_history(spark, src))
    saves = [r.seq for r in parsed.filter(F.col("op") == "save").select("seq").collect()]
    report = checkpoint(K.lookups(contacts.contact_events(spark, src), parsed))
    for s in saves:
        _write_blocks(K.as_of(versions, s), f"{out}/save-{s}/book")
        text.write_delimited(text.in_order(report.filter(F.col("seq") < s), "seq", "match_rank"),
                             f"{out}/save-{s}/lookups")
    text.write_delimited(contacts.contact_rejections(spark, src), f"{out}/rejections")
    versions.filter("valid_to IS NULL").select(*K.CONTACT_COLUMNS).write.mode("overwrite").parquet(f"{out}/contacts")


def run_export_blocks(spark, src, out):
    _write_blocks(contacts.maintain_contacts(spark, src), out)


JOBS = {
    "locality_photo_counts": run_locality_counts,
    "top_localities": run_top_localities,
    "top_locality_tags": run_top_locality_tags,
    "researcher_measurement_counts": run_researcher_counts,
    "measurement_clusters": run_measurement_clusters,
    "measurement_clusters_trimmed": run_measurement_clusters_trimmed,
    "cancer_type_counts": run_cancer_type_counts,
    "frequent_gene_sets": run_frequent_gene_sets,
    "gene_rules": run_gene_rules,
    "classify_vectors": run_classify_vectors,
    "vector_classifier_evaluation": run_vector_evaluation,
    "random_forest_images": _image_job(images.random_forest_images),
    "boosted_stumps_images": _image_job(images.boosted_stumps_images),
    "neural_network_images": run_neural_network,
    "maintain_contacts": run_maintain_contacts,
    "export_contact_blocks": run_export_blocks,
}

#: Jobs that can read text files.
TEXT_JOBS = ("locality_photo_counts", "researcher_measurement_counts", "cancer_type_counts")

STREAMS = {
    "locality_photo_counts_stream": photos_stream.locality_photo_counts_stream,
    "photo_sessions_stream": photos_stream.photo_sessions_stream,
    "researcher_measurement_counts_stream": cytometry_stream.researcher_measurement_counts_stream,
    "maintain_contacts_stream": contacts_stream.maintain_contacts_stream,
}


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="orchard")
    ap.add_argument("job", nargs="?")
    ap.add_argument("--input", help="tables folder (or itemset text for gene_rules)")
    ap.add_argument("--output")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--text", action="store_true", help="read text files: " + ", ".join(TEXT_JOBS))
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.text and args.job not in TEXT_JOBS:
        ap.error("--text is for " + ", ".join(TEXT_JOBS))
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, *STREAMS])))
        return 0
    spark: SparkSession = build_session(args.master)
    if args.job in STREAMS:
        from orchard.streaming.common import StreamPaths
        paths = StreamPaths(f"{args.output}/_checkpoint", f"{args.output}/table")
        STREAMS[args.job](spark, args.input, paths)
    elif args.text:
        JOBS[args.job](spark, args.input, args.output, read=text.text_table)
    else:
        JOBS[args.job](spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
