"""Lloyd's k-means with explicit, seeded starts.

Points stay in a cached DataFrame with one double column per dimension.
Centres are model-sized (k rows), so each step inlines them as literals in a
single projection - nearest centre by Euclidean distance, ties to the lowest
id - followed by a per-cluster aggregate whose partial sums are all that is
shuffled.  Only the k new centres return to the driver.  A centre that gets
no points disappears for good, so k can shrink.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import written

Centres = list[tuple[int, tuple[float, ...]]]


def uniform_from_seed(seed: int, centre_id: int, dim: int) -> float:
    """Deterministic uniform in [0, 1): first eight hex digits of
    md5("seed:id:dim") over 16**8 (Spark's ``md5`` gives the same digits)."""
    digest = hashlib.md5(f"{seed}:{centre_id}:{dim}".encode()).hexdigest()
    return int(digest[:8], 16) / 16 ** 8


def initial_centres(bounds: Sequence[tuple[float, float]], k: int, seed: int) -> Centres:
    """k starts with ids 1..k drawn uniformly in the box ``bounds``."""
    return [(j, tuple(lo + uniform_from_seed(seed, j, d) * (hi - lo)
                      for d, (lo, hi) in enumerate(bounds)))
            for j in range(1, k + 1)]


def bounds_of(points: DataFrame, dims: Sequence[str]) -> list[tuple[float, float]] | None:
    aggs = []
    for d in dims:
        aggs += [F.min(d), F.max(d)]
    row = points.agg(*aggs).first()
    if row is None or row[0] is None:
        return None
    return [(row[2 * i], row[2 * i + 1]) for i in range(len(dims))]


def nearest(dims: Sequence[str], centres: Centres) -> Column:
    """Struct(distance, cluster_id) of the nearest centre; null if none."""
    if not centres:
        return F.lit(None).cast("struct<distance:double,cluster_id:int>")
    cands = []
    for cid, c in centres:
        d2 = None
        for name, v in zip(dims, c):
            t = (F.col(name) - F.lit(float(v))) * (F.col(name) - F.lit(float(v)))
            d2 = t if d2 is None else d2 + t
        cands.append(F.struct(F.sqrt(d2).alias("distance"), F.lit(cid).cast("int").alias("cluster_id")))
    return F.array_min(F.array(*cands))


def assign(points: DataFrame, dims: Sequence[str], centres: Centres) -> DataFrame:
    """Points with their nearest centre id and Euclidean distance."""
    best = nearest(dims, centres)
    return (points.withColumn("__best", best)
            .withColumn("cluster_id", F.col("__best.cluster_id"))
            .withColumn("distance", F.col("__best.distance")).drop("__best"))


@dataclass
class KMeansResult:
    centres: Centres
    costs: list[float] = field(default_factory=list)   # cost after i steps, i = 0..steps
    alive: list[int] = field(default_factory=list)     # centres alive after i steps
    sizes: dict = field(default_factory=dict)          # points per final centre


def _step(points: DataFrame, dims: Sequence[str], centres: Centres):
    best = nearest(dims, centres)
    scored = points.select(best.alias("b"), *dims)
    rows = (scored.groupBy(F.col("b.cluster_id").alias("cid"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("b.distance") * F.col("b.distance")).alias("cost"),
                 *[F.avg(d).alias(d) for d in dims])
            .collect())
    rows = sorted(r for r in rows if r["cid"] is not None)
    new = [(r["cid"], tuple(r[d] for d in dims)) for r in rows]
    return new, float(sum(r["cost"] for r in rows)), {r["cid"]: r["n"] for r in rows}


def _save_state(spark: SparkSession, path: str, step: int, centres: Centres, dims) -> None:
    rows = [(step, cid, [float(x) for x in c]) for cid, c in centres]
    (spark.createDataFrame(rows, "step int, cluster_id int, centre array<double>")
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/step={step}"))


def _load_state(spark: SparkSession, path: str):
    df = written(spark, path)
    if df is None:
        return None
    last = df.agg(F.max("step")).first()[0]
    if last is None:
        return None
    rows = df.filter(F.col("step") == last).orderBy("cluster_id").collect()
    return last, [(r["cluster_id"], tuple(r["centre"])) for r in rows]


def _run_key(points: DataFrame, dims: Sequence[str], starts: Centres, steps: int) -> str:
    """Names a run by its points, starts and steps, so that a run on other data
    never resumes from these centres."""
    content = points.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*dims)),
                         F.sum(F.xxhash64(*dims).cast("decimal(38,0)"))).first()
    return hashlib.md5(repr((tuple(map(str, content)), starts, steps)).encode()).hexdigest()


def fit(points: DataFrame, dims: Sequence[str], starts: Centres, steps: int = 10,
        state_path: str | None = None) -> KMeansResult:
    """Run exactly ``steps`` Lloyd steps (no early stop) from ``starts``.

    With ``state_path`` the centres after every step are saved there, and a
    rerun on the same points, starts and steps resumes from the last saved step
    with the same result.
    """
    spark = points.sparkSession
    cached = points.select(*dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres, first = list(starts), 0
        if state_path:
            state_path = f"{state_path}/{_run_key(cached, dims, centres, steps)}"
            saved = _load_state(spark, state_path)
            if saved is not None:
                first, centres = saved
        result = KMeansResult(centres=centres)
        for i in range(first, steps + 1):
            new, cost, sizes = _step(cached, dims, centres)
            result.costs.append(cost)
            result.alive.append(len(centres))
            if i == steps:
                result.sizes = sizes
                break
            centres = new
            if state_path:
                _save_state(spark, state_path, i + 1, centres, dims)
        result.centres = centres
        return result
    finally:
        cached.unpersist()


def summary_frame(spark: SparkSession, result: KMeansResult, dims: Sequence[str]) -> DataFrame:
    """(cluster_id, n, *dims) for each final centre with at least one point."""
    rows = [(cid, int(result.sizes[cid]), *[float(x) for x in c])
            for cid, c in result.centres if result.sizes.get(cid, 0) > 0]
    schema = "cluster_id int, n bigint, " + ", ".join(f"{d} double" for d in dims)
    return spark.createDataFrame(rows, schema)
