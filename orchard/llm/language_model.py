"""Language-model scores of texts by context-tree weighting.

The tree (`context_tree`) is counted over every text that may be learnt from.
Neither it nor the vocabulary is ever held whole: texts are dealt into blocks
of bounded size, a block asks for the few entries that its own texts use, and
those are sent back to it.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm import context_tree
from orchard.llm.texts import chunks, release, releasing, sum_by_key, text_blocks, words
from orchard.session import checkpoint

END = b"\n"
BLOCK_BYTES = 32_000_000
#: Characters that are turned into keys at once.
KEYED_AT_ONCE = 400_000
#: Keys that a task merges and sends on at once.
ROWS_AT_ONCE = 500_000
#: Partitions of the model for each block of text.
PARTS_A_BLOCK = 8
SCHEMA = ("id long, learnt boolean, n_bytes long, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double, bits_per_byte double")


def _keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and codes of all bytes of some texts, each with the
    number of them in every text. A token's key is a hash below zero, so that
    both kinds fit one column. The model reads words with one space between
    them and a line break behind the last."""
    tokens = [[*words(t), END] for t in texts]
    n_tokens = np.fromiter(map(len, tokens), np.int64, len(tokens))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for t in tokens for w in t), np.uint64, n_tokens.sum())
    plain = [b" ".join(t[:-1]) + END for t in tokens]
    n_bytes = np.fromiter(map(len, plain), np.int64, len(plain))
    return (hashes | np.uint64(1 << 63)).view(np.int64), n_tokens, context_tree.codes(plain), n_bytes


def _merged(sums: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(*(np.concatenate(x) for x in zip(*sums)))


def _ranges(sums: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[list[int], list[int]]]:
    """Cuts sorted keys into ranges of about `ROWS_AT_ONCE`: where each begins and ends in every sum."""
    largest = max((keys for keys, _ in sums), key=len)
    low = [0] * len(sums)
    for at in range(ROWS_AT_ONCE, len(largest), ROWS_AT_ONCE):
        high = [int(np.searchsorted(keys, largest[at])) for keys, _ in sums]
        yield low, high
        low = high
    yield low, [len(keys) for keys, _ in sums]


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, all of which are among the sorted `keys`."""
    distinct, inverse = np.unique(wanted, return_inverse=True)
    return values[np.searchsorted(keys, distinct)][inverse]


def _count_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys that a block uses, with their counts in texts to learn from. Sums of
    pieces are merged as soon as two are of like size, so that few are held."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for rows in batches:
        block, learn = rows["block"].iloc[0], rows["learn"].to_numpy(np.int64)
        for start, texts in chunks(rows["text"], KEYED_AT_ONCE):
            named, n_tokens, codes, n_bytes = _keys(texts)
            known = learn[start:start + len(texts)]
            held.append(sum_by_key(np.concatenate([named, codes]), np.concatenate([known.repeat(n_tokens), known.repeat(n_bytes)])))
            while len(held) > 1 and len(held[-2][0]) < 2 * len(held[-1][0]):
                held.append(_merged([held.pop(), held.pop()]))
    for low, high in _ranges(held):
        keys, counts = _merged([(k[a:b], n[a:b]) for (k, n), a, b in zip(held, low, high)])
        yield pd.DataFrame({"block": np.full(len(keys), block, np.int32), "key": keys, "n": counts})


def _score_block(tokens_seen: int, words_seen: int):
    def score(rows: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in SCHEMA.split(", ")])
        release()
        order = np.argsort(entries["key"].to_numpy())
        keys, values = entries["key"].to_numpy()[order], entries["value"].to_numpy()[order]
        del order
        parts = []
        for _, texts in chunks(rows["text"], KEYED_AT_ONCE):
            named, n_tokens, codes, n_bytes = _keys(texts)
            counts, first = _looked_up(named, keys, values), np.cumsum(n_tokens) - n_tokens
            base = np.add.reduceat(np.log10((counts + 1) / (tokens_seen + words_seen + 1)), first)
            score = np.add.reduceat(_looked_up(codes, keys, values), np.cumsum(n_bytes) - n_bytes)
            parts.append((n_bytes, n_tokens, np.add.reduceat((counts > 0).astype(int), first), base, score))
        del keys, values
        release()
        n_bytes, n_tokens, n_known, base, score = map(np.concatenate, zip(*parts))
        return pd.DataFrame({"id": rows["id"], "learnt": rows["learn"], "n_bytes": n_bytes, "n_tokens": n_tokens,
                             "n_known": n_known, "train_tokens": tokens_seen, "base_score": base, "score": score,
                             "bits_per_byte": -score * np.log2(10) / n_bytes})
    return score


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All entries of a partition as arrays: distinct keys in order with their
    counts, and the blocks that use each."""
    held = [b for b in batches if len(b)]
    if held:
        key, block, n = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("key", "block", "n"))
        order = np.argsort(key, kind="stable")
        keys, uses = np.unique(key, return_counts=True)
        counts = np.add.reduceat(n[order], np.cumsum(uses) - uses)
        seen = counts[keys < 0]
        yield pd.DataFrame({"tokens": [seen.sum()], "words": [np.count_nonzero(seen)], "keys": [keys.tobytes()],
                            "counts": [counts.tobytes()], "uses": [uses.astype(np.int32).tobytes()],
                            "blocks": [block[order].astype(np.int32).tobytes()]})


def _crown_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"]):
            keys, counts = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)
            if keys[-1] >= 0:
                rows = context_tree.crown_counts(keys[keys >= 0], counts[keys >= 0])
                yield pd.DataFrame(dict(zip(("key", "zeros", "ones", "below"), rows)))


def _entry_rows(crown):
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, value = np.frombuffer(row.keys, np.int64), np.frombuffer(row.counts, np.int64).astype(float)
                codes = keys >= 0
                if codes.any():
                    value[codes] = context_tree.log10_probabilities(keys[codes], value[codes], crown)
                uses = np.frombuffer(row.uses, np.int32)
                yield pd.DataFrame({"block": np.frombuffer(row.blocks, np.int32), "key": keys.repeat(uses),
                                    "value": value.repeat(uses)})
    return entries


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores every text with a model of those where `learn` is true.

    Returns for each row of `docs` its id, whether it was learnt from, its
    tokens (words and one end), how many of them the learnt texts hold, the
    log10 probability under single-word counts with one added to each
    (`base_score`) and under the context tree (`score`), and the tree's code
    length in bits per byte. Texts are read in lower case with single spaces.

    A null text is empty: it costs the end alone. Where `learn` is null, the
    text isn't learnt from. Repeated rows each count and each return a row. An
    empty table gives an empty result; without texts to learn from all bytes
    are equally likely. Other columns of `docs` are neither read nor returned.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    count, block = text_blocks(rows, block_bytes, F.col("id"), F.col("text"))
    blocks = rows.withColumn("block", block).groupBy("block")
    asked = blocks.applyInPandas(releasing(_count_block), "block int, key long, n long")
    # codes of a subtree meet in one partition, and the checkpoint keeps partitions as they are;
    # their number is given, for Spark would join small ones to larger than a task should hold
    subtree = F.shiftright("key", 8 * (context_tree.DEPTH + 1 - context_tree.CROWN))
    spread = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS_A_BLOCK * count)
    parts = checkpoint(asked.repartition(spread, F.when(F.col("key") < 0, F.col("key")).otherwise(subtree)).mapInPandas(
        releasing(_gather), "tokens long, words long, keys binary, counts binary, uses binary, blocks binary"))
    tokens_seen, words_seen = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    # at most 256 contexts x 255 decisions, whatever the corpus
    crown = (parts.mapInPandas(releasing(_crown_rows), "key long, zeros double, ones double, below double")
             .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toPandas())
    crown = context_tree.crown_mixture(*(crown[c].to_numpy() for c in crown.columns))
    entries = parts.mapInPandas(releasing(_entry_rows(crown)), "block int, key long, value double").groupBy("block")
    return blocks.cogroup(entries).applyInPandas(_score_block(tokens_seen, words_seen), SCHEMA)
