"""Removal of lines that follow a template found in several documents.

Lines are parsed as a log parser does it (He et al., 2017), down a tree of
fixed depth: by their number of words, then by their leading words, then by the
rest. Two things are variable in a template: words with a digit, and one quarter
of the words behind the leading ones, so a line ends at one leaf for each
quarter left out and at one that holds all of it. Lines that meet at a leaf
follow one template. A leaf is a hash, so the tree needs no memory of its own.

Words may also vary at several separate places. Distinct lines of one length and
with the same leading words therefore vote on the word at each place, and those
that are mostly as the vote says follow one template too.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint

#: Leading words, which are never variable.
DEPTH = 3
#: Words that a line needs before a quarter of it may be variable.
LEAST_WORDS = 8
PARTS = 4
#: A line follows a vote if so many of the words behind the leading ones are as
#: voted, and at least so many words.
LIKENESS, LEAST_ALIKE = 0.7, 5
FIELD = "<*>"
#: Tables of up to so many rows, each of a few numbers, are sent to every task
#: instead of moving the texts that they are joined with.
FEW_ROWS = 2_000_000


def _lines(docs: DataFrame, text: Column) -> DataFrame:
    """Adds the lines of a text that hold a word, one a row: their place `at`, the
    `line` with one space between words and a field in place of each word with a
    digit, and its number of words, `size`. Lines of which fields are more than
    half stay as they are, for numbers alone make no template."""
    plain = F.when(text.rlike(r"[\t\r\f\x0b]"), F.translate(text, "\t\r\f\v", "    ")).otherwise(text)
    rows = docs.select("*", F.posexplode(F.split(plain, "\n")).alias("at", "raw")).withColumn("raw", F.trim("raw")).filter("raw <> ''")
    spaced = rows.withColumn("raw", F.when(F.contains("raw", F.lit("  ")), F.regexp_replace("raw", " +", " ")).otherwise(F.col("raw")))
    sized = spaced.withColumn("size", F.size(F.split("raw", " ")))
    fields = F.regexp_replace("raw", r"[^ \d]*\d[^ ]*", FIELD)
    few = F.when(F.col("raw").rlike(r"\d"), 2 * F.regexp_count(fields, F.lit(r"<\*>")) <= F.col("size"))
    return sized.withColumn("line", F.when(few, fields).otherwise(F.col("raw"))).drop("raw")


def _leaves() -> list[Column]:
    """Hashes of the paths that a line takes down the tree: `whole`, `branch` (the
    number of words and the leading ones) and one for each quarter left out."""
    size, part = F.col("size"), F.ceil((F.col("size") - DEPTH) / PARTS).cast("int")

    def words(count: Column) -> Column:  # the first ones, or the last ones if below zero
        return F.call_function("substring_index", F.col("line"), F.lit(" "), count)

    cuts = [F.xxhash64(size, F.lit(i), words(DEPTH + i * part), words(-F.greatest(F.lit(0), size - DEPTH - (i + 1) * part)))
            for i in range(PARTS)]
    long = size >= LEAST_WORDS
    return [F.xxhash64("line").alias("whole"), F.when(long, F.xxhash64(size, words(F.lit(DEPTH)))).alias("branch"),
            *(F.when(long, c).alias(f"cut{i}") for i, c in enumerate(cuts))]


def _near(rows: DataFrame) -> DataFrame:
    """Writes rows of a few numbers, and lets them be broadcast if they are few."""
    rows = checkpoint(rows)
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def _voted(lines: DataFrame) -> DataFrame:
    """Lines that follow the vote of their branch, with the first document that
    holds any such line: whole, voted_first. `lines` holds each once."""
    places = lines.select("branch", F.posexplode(F.split("line", " ")).alias("place", "word")).filter(F.col("place") >= DEPTH)
    votes = (places.groupBy("branch", "place", "word").agg(F.count("*").alias("votes")).groupBy("branch", "place")
             .agg(F.sum("votes").alias("all"), F.max(F.struct("votes", "word")).alias("most")))
    fixed = F.when(2 * F.col("most.votes") > F.col("all"), F.col("most.word"))
    templates = votes.groupBy("branch").agg(F.array_sort(F.collect_list(F.struct("place", fixed.alias("word"))))["word"].alias("voted"))
    rest = F.slice(F.split("line", " "), DEPTH + 1, F.size("voted"))
    alike = F.size(F.filter(F.zip_with(rest, "voted", lambda a, b: a.eqNullSafe(b)), lambda same: same))
    followers = lines.join(templates, "branch").filter((alike >= LIKENESS * F.size("voted")) & (alike >= LEAST_ALIKE))
    firsts = followers.groupBy("branch").agg(F.min("first").alias("voted_first"))
    return followers.select("branch", "whole").join(firsts, "branch").select("whole", "voted_first")


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 1) -> DataFrame:
    """Removes lines whose template an earlier document holds too.

    The document with the smallest id keeps its lines, so that no content is
    lost; recurrences inside one document stay, as do lines of fewer than
    `least_words` words. All rows and columns of `docs` are returned, with the
    text that is left and the number of its `dropped_lines`, which replaces a
    column of that name.

    Null texts stay null and empty ones empty. Rows with the same id are one
    document, as are all rows without an id, which come last. An empty table
    gives an empty result.

    Texts are parsed once, into hashes. Distinct lines are then compared, each
    with the first document that holds it; the vote reads the words of those
    alone that share a branch with other documents' lines and no leaf."""
    key = F.xxhash64(id_column, text_column)
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("id"), key.alias("key"), F.col(text_column).alias("text"))
    parsed = _lines(texts, F.col("text")).filter(F.col("size") >= least_words)
    lines = checkpoint(parsed.select("id", "key", "at", *_leaves()))
    cuts = [f"cut{i}" for i in range(PARTS)]
    distinct = lines.groupBy("whole").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("branch").alias("branch"),
                                          *(F.max(c).alias(c) for c in cuts))
    distinct = checkpoint(distinct)
    leaves = distinct.filter("branch IS NOT NULL").select("whole", "first", F.explode(F.array(*cuts)).alias("leaf"))
    shared = leaves.groupBy("leaf").agg(F.min("first").alias("leaf_first"), F.max("first").alias("leaf_last")).filter("leaf_first < leaf_last")
    earlier = leaves.join(shared, "leaf").groupBy("whole").agg(F.min("leaf_first").alias("leaf_first"))
    known = checkpoint(distinct.drop(*cuts).join(earlier, "whole", "left").withColumn("since", F.least("first", "leaf_first")))
    # a vote can only drop lines where several documents have one that no leaf has caught
    open_branches = (known.filter("branch IS NOT NULL AND first = since").groupBy("branch")
                     .agg(F.min("first").alias("a"), F.max("first").alias("b")).filter("a < b").select("branch"))
    voters = checkpoint(known.join(open_branches, "branch", "left_semi").select("whole", "branch", "first"))
    holders = texts.join(_near(voters.select(F.col("first").alias("id")).distinct()), "id", "left_semi")
    written = _lines(holders.select("text"), F.col("text")).select(F.xxhash64("line").alias("whole"), "line")
    ballots = written.join(voters, "whole").dropDuplicates(["whole"])
    since = F.least("since", "voted_first")
    recurring = _near(known.join(_voted(ballots), "whole", "left").filter(since < F.col("last")).select("whole", since.alias("since")))
    gone = checkpoint(lines.join(recurring, "whole").filter("id > since").select("key", "at"))
    dropped = gone.groupBy("key").agg(F.collect_set("at").alias("places"))
    if gone.count() <= FEW_ROWS:
        dropped = F.broadcast(dropped)
    # columns of `docs` stay inside one, so that none can clash
    held = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(dropped, "key", "left")
    text, places = F.col("doc").getField(text_column), F.col("places")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
    changed = F.when(places.isNotNull(), left).otherwise(text).alias(text_column)
    return held.select(*(changed if c == text_column else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "dropped_lines"),
                       F.coalesce(F.size("places"), F.lit(0)).alias("dropped_lines"))
