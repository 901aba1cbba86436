"""Approximate nearest neighbours with a navigable small-world graph per shard.

Distinct vectors are dealt into shards of bounded size. Each shard gets a
hierarchical graph, kept as flat arrays of neighbours in one row. A search
descends every shard's graph and the shards' results are merged.
"""
from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint

SHARD_ROWS = 4_000
QUERY_BLOCK = 10_000
#: Links that a vector makes; it may hold twice as many in the lowest layer.
LINKS = 16
#: Vectors that are weighed up for its links, and kept open during a search.
BUILD_WIDTH, SEARCH_WIDTH = 96, 128


def usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spread(vectors: np.ndarray, at: np.ndarray, near: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
    """Of the nearest vectors, nearest first, those that lie closer to the vector
    itself than to any chosen before, so that links lead in all directions."""
    among = vectors[near]
    square = (among**2).sum(1)
    between = square[:, None] + square - 2 * among @ among.T
    chosen: list[int] = []
    closest = np.full(len(near), np.inf)
    for i in range(len(near)):
        if distance[i] < closest[i]:
            chosen.append(i)
            if len(chosen) == most:
                break
            np.minimum(closest, between[i], out=closest)
    return near[chosen]


def build(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up, each as (members, neighbours): a row of
    neighbours for each member, filled up with -1. Vectors enter one by one and
    link to the best of those before them; each higher layer holds a sixteenth."""
    level = (-np.log(np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    level[0] = level.max()
    layers = []
    for height in range(level.max() + 1):
        members = np.flatnonzero(level >= height)
        own = vectors[members].astype(np.float32)
        square, most = (own**2).sum(1), LINKS * (2 if height == 0 else 1)
        links: list[list[int]] = [[] for _ in members]
        for start in range(0, len(members), 512):
            rows = np.arange(start, min(start + 512, len(members)))
            apart = square[:rows[-1] + 1] - 2 * own[rows] @ own[:rows[-1] + 1].T + square[rows][:, None]
            for i, distance in zip(rows, apart):
                distance = distance[:i]
                near = np.argpartition(distance, BUILD_WIDTH)[:BUILD_WIDTH] if i > BUILD_WIDTH else np.arange(i)
                near = near[np.argsort(distance[near], kind="stable")]
                for j in _spread(own, i, near, distance[near], LINKS):
                    links[i].append(j)
                    links[j].append(i)
        flat = np.full((len(members), most), -1, np.int32)
        for i, found in enumerate(links):
            near = np.array(found, np.int64)
            if len(near) > most:
                distance = ((own[near] - own[i])**2).sum(1)
                order = np.argsort(distance, kind="stable")
                kept = _spread(own, i, near[order], distance[order], most)
                rest = near[order][~np.isin(near[order], kept)]  # free places go to the nearest
                near = np.concatenate([kept, rest])[:most]
            flat[i, :len(near)] = near
        layers.append((members.astype(np.int32), flat))
    return layers


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray, width: int) -> np.ndarray:
    """The `width` nearest vectors that the graph leads to, nearest first."""
    entry = 0
    for members, neighbours in reversed(layers[1:]):  # walk to the nearest of each higher layer
        at = int(np.searchsorted(members, entry))
        best = ((vectors[members[at]] - query)**2).sum()
        while True:
            near = neighbours[at][neighbours[at] >= 0]
            if not len(near):
                break
            distance = ((vectors[members[near]] - query)**2).sum(1)
            if distance.min() >= best:
                break
            best, at = distance.min(), int(near[distance.argmin()])
        entry = int(members[at])
    neighbours = layers[0][1]
    seen = np.zeros(len(vectors), bool)
    seen[entry] = True
    first = float(((vectors[entry] - query)**2).sum())
    todo, found = [(first, entry)], [(-first, entry)]
    while todo and (todo[0][0] <= -found[0][0] or len(found) < width):
        _, at = heapq.heappop(todo)
        near = neighbours[at]
        near = near[near >= 0]
        near = near[~seen[near]]
        seen[near] = True
        for distance, i in zip(((vectors[near] - query)**2).sum(1).tolist(), near.tolist()):
            if len(found) < width:
                heapq.heappush(found, (-distance, i))
            elif distance < -found[0][0]:
                heapq.heapreplace(found, (-distance, i))
            else:
                continue
            heapq.heappush(todo, (distance, i))
    return np.array([i for _, i in sorted(found, reverse=True)])


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("first", kind="stable")  # the same graph in every run
    vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
    layers = build(vectors)
    ids = [np.asarray(i, np.int64) for i in rows["ids"]]
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "size": [vectors.shape[1]], "vectors": [vectors.tobytes()],
        "ids": [np.concatenate(ids).tobytes()], "copies": [np.array([len(i) for i in ids], np.int32).tobytes()],
        "members": [[m.tobytes() for m, _ in layers]], "neighbours": [[n.tobytes() for _, n in layers]]})


def build_index(table: DataFrame, copies: int, id_column: str = "vec_id", vector_column: str = "embedding",
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard: its vectors, ids and layers as flat arrays.

    Every usable vector is indexed. Equal vectors are one node, which keeps the
    `copies` smallest of their ids: a search for fewer never needs more. Vectors
    of unlike length lie in separate shards. Rows with a null id, and vectors
    that are null, zero or not finite, are passed over."""
    rows = table.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    # each task passes on few ids of a vector, however many copies it has
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = checkpoint(rows.distinct().withColumn("copy", copy).filter(F.col("copy") <= copies)
                          .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                          .withColumn("first", F.col("ids")[0]))
    shards = 1 + distinct.count() // shard_rows
    shard = F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return distinct.withColumn("shard", shard).groupBy("shard").applyInPandas(
        _build_shard, "shard string, size int, vectors binary, ids binary, copies binary, "
                      "members array<binary>, neighbours array<binary>")


def _search_shard(k: int, width: int):
    def found(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(queries):
            shard = index.iloc[0]
            vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["size"])
            ids, copies = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["copies"], np.int32)
            begin = np.cumsum(copies) - copies
            layers = [(m := np.frombuffer(a, np.int32), np.frombuffer(b, np.int32).reshape(len(m), -1))
                      for a, b in zip(shard["members"], shard["neighbours"])]
            for query, vector in zip(queries["query_id"], queries["vector"]):
                near = search(vectors, layers, vector, max(width, k + 1))
                score = np.sqrt(((vectors[near] - vector)**2).sum(1))
                hits = sorted((s, i) for s, n in zip(score.tolist(), near)
                              for i in ids[begin[n]:begin[n] + copies[n]].tolist() if i != query)
                rows += [(query, i, s) for s, i in hits[:k]]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    return found


def nearest(table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding", width: int = SEARCH_WIDTH) -> DataFrame:
    """The `k` nearest rows of `table` that the graphs find for each row of `queries`.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id. A query isn't its own
    neighbour, but an equal vector with another id is. Both tables have the two
    named columns; others aren't read. Vectors that are null, zero, not finite
    or of another length than the query's are never found, and find nothing. A
    query that is repeated counts once; empty tables give no rows."""
    index = checkpoint(build_index(table, k + 1, id_column, vector_column))
    asked = queries.select(F.col(id_column).cast("long").alias("query_id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    asked = asked.filter(F.col("query_id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["query_id"])
    blocks = 1 + asked.count() // QUERY_BLOCK
    # every query visits every shard of its length, in blocks of bounded size
    asked = (asked.withColumn("for_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .join(index.select(F.col("shard").alias("for_shard"), F.col("size").alias("length")),
                   F.size("vector") == F.col("length")))
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))
    hits = shards.groupBy("shard", "block").cogroup(asked.groupBy("for_shard", "for_block")).applyInPandas(
        _search_shard(k, width), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
