"""Cytometry: gated measurements, researcher attribution and clustering.

A measurement is valid when both scatter values lie in [1, 150000]; points
are valid rows with all three clustering markers, taken in the order
(ly6c, cd11b, sca1).  Counts are aggregated per sample before they meet the
experiments table, so the join sees one row per sample, not per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import kmeans
from orchard.operators.graph import team_influence
from orchard.operators.ranks import rank_correlation
from orchard.operators.selection import keep_smallest
from orchard.session import checkpoint
from orchard.sources.tables import table

SCATTER_LOW, SCATTER_HIGH = 1, 150000
MARKERS = ("ly6c", "cd11b", "sca1")
ALL_MARKERS = ("cd48", "ly6g", "cd117", "sca1", "cd11b", "cd150", "cd11c", "b220", "ly6c", "cd3", "cd19", "cd45", "cd8a", "nk11")
K, SEED, STEPS = 10, 0, 10
FIXED_BOX = (-1.0, 6.0)
KEEP_NUM, KEEP_DEN = 9, 10


# ---------------------------------------------------------------- operators

def is_valid(fsc: str = "fsc_a", ssc: str = "ssc_a"):
    """Both scatter values present and inside the inclusive gate."""
    return (F.col(fsc).between(SCATTER_LOW, SCATTER_HIGH)
            & F.col(ssc).between(SCATTER_LOW, SCATTER_HIGH))


def points_of(measurements: DataFrame) -> DataFrame:
    """Valid measurements with all three markers: (sample, ly6c, cd11b, sca1)."""
    present = F.col(MARKERS[0]).isNotNull()
    for m in MARKERS[1:]:
        present = present & F.col(m).isNotNull()
    return measurements.filter(is_valid() & present).select("sample", *MARKERS)


def signals_of(measurements: DataFrame) -> DataFrame:
    """One row for each marker that a valid measurement has: (sample, marker, acq_time, value)."""
    signals = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(m).alias("value")) for m in ALL_MARKERS])
    timed = measurements.filter(is_valid() & F.col("acq_time").isNotNull() & ~F.isnan("acq_time"))
    return (timed.select("sample", "acq_time", F.explode(signals).alias("signal")).select("sample", "signal.marker", "acq_time", "signal.value")
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))


def researchers_of(experiments: DataFrame) -> DataFrame:
    """One row per researcher named on a sample: split on ';', trim spaces."""
    names = F.transform(F.split("researchers", ";", -1), lambda s: F.trim(s))
    return experiments.select("sample", F.explode(F.filter(names, lambda s: s != "")).alias("researcher"))


def valid_counts_per_sample(measurements: DataFrame) -> DataFrame:
    return (measurements.filter(is_valid()).groupBy("sample")
            .agg(F.count(F.lit(1)).alias("n")))


def credit_researchers(per_sample: DataFrame, experiments: DataFrame, keys=()) -> DataFrame:
    """Sum per-sample counts ``n`` onto every researcher of the sample."""
    return (per_sample.join(researchers_of(experiments), "sample")
            .groupBy("researcher", *keys).agg(F.sum("n").alias("measurement_count")))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return points_of(table(spark, root, "measurements"))


def _box_starts(points: DataFrame, k: int, seed: int, fixed: bool):
    if fixed:
        bounds = [FIXED_BOX] * len(MARKERS)
    else:
        bounds = kmeans.bounds_of(points, MARKERS)
        if bounds is None:
            return []
    return kmeans.initial_centres(bounds, k, seed)


def plain_fit(points: DataFrame, k: int = K, seed: int = SEED, steps: int = STEPS,
              state_path: str | None = None) -> kmeans.KMeansResult:
    return kmeans.fit(points, MARKERS, _box_starts(points, k, seed, False), steps, state_path)


def trim(points: DataFrame, result: kmeans.KMeansResult) -> DataFrame:
    """Keep the floor(9n/10) nearest points of each cluster of n points,
    ties by the marker values; distances to the fitted centres."""
    assigned = kmeans.assign(points, MARKERS, result.centres)
    quotas = {cid: n * KEEP_NUM // KEEP_DEN for cid, n in result.sizes.items()}
    return keep_smallest(assigned, "cluster_id", ["distance", *MARKERS], quotas,
                         sizes=dict(result.sizes))


def trimmed_fit(points: DataFrame, k: int = K, seed: int = SEED, steps: int = STEPS,
                refit_on: str = "trimmed"):
    """Fit from fixed-box starts, trim each cluster, refit from the same
    starts on the kept points (``refit_on="all"`` refits on every point, so
    the trim has no effect).  Returns (result, points the result covers)."""
    starts = _box_starts(points, k, seed, True)
    first = kmeans.fit(points, MARKERS, starts, steps)
    if refit_on == "all":
        return first, points
    kept = trim(points, first).select("sample", *MARKERS)
    kept = checkpoint(kept)
    return kmeans.fit(kept, MARKERS, starts, steps), kept


# --------------------------------------------------------------------- jobs

def gated_measurement_points(spark: SparkSession, root: str) -> DataFrame:
    """Points the clustering uses: (sample, ly6c, cd11b, sca1)."""
    return _points(spark, root)


def sample_valid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid and total rows per sample."""
    m = table(spark, root, "measurements")
    return m.groupBy("sample").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(is_valid(), 1)).alias("valid_rows"))


def sample_researchers(spark: SparkSession, root: str) -> DataFrame:
    """One row per researcher named on each experiments row."""
    return researchers_of(table(spark, root, "experiments"))


def researcher_influence(spark: SparkSession, root: str) -> DataFrame:
    """Researchers ranked by their place in the network of people who work on
    the same samples."""
    named = researchers_of(table(spark, root, "experiments")).groupBy("sample").agg(
        F.array_sort(F.collect_set("researcher")).alias("members"))  # those of one sample
    teams = named.groupBy("members").agg(F.count("*").alias("times"))
    return team_influence(teams).select(F.col("member").alias("researcher"), F.col("n").alias("n_samples"), "score")


def researcher_measurement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid measurements credited to each researcher through their samples."""
    per_sample = valid_counts_per_sample(table(spark, root, "measurements"))
    return credit_researchers(per_sample, table(spark, root, "experiments"))


def measurement_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest value of each clustering marker over the points."""
    aggs = []
    for m in MARKERS:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    one = _points(spark, root).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("marker"), F.col(f"min_{m}").alias("min_value"),
                 F.col(f"max_{m}").alias("max_value")) for m in MARKERS]))
    return one.select(stacked.alias("s")).select("s.*").filter(F.col("min_value").isNotNull())


def initial_centres(spark: SparkSession, root: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The k seeded starts, uniform in the points' bounding box."""
    starts = _box_starts(_points(spark, root), k, seed, False)
    return spark.createDataFrame([(cid, *map(float, c)) for cid, c in starts],
                                 "cluster_id int, ly6c double, cd11b double, sca1 double")


def measurement_clusters(spark: SparkSession, root: str, k: int = K, seed: int = SEED,
                         steps: int = STEPS, state_path: str | None = None) -> DataFrame:
    """Size and centre of each cluster after ten k-means steps."""
    result = plain_fit(_points(spark, root), k, seed, steps, state_path)
    return kmeans.summary_frame(spark, result, MARKERS)


def kmeans_cost_trace(spark: SparkSession, root: str, k: int = K, seed: int = SEED,
                      steps: int = STEPS) -> DataFrame:
    """Cost (sum of squared distances) and live centres after each step."""
    result = plain_fit(_points(spark, root), k, seed, steps)
    rows = [(i, int(a), float(c)) for i, (a, c) in enumerate(zip(result.alive, result.costs))]
    return spark.createDataFrame(rows, "iteration int, n_centres int, cost double")


def measurement_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every point with its final cluster and distance to that centre."""
    points = _points(spark, root)
    result = plain_fit(points)
    return kmeans.assign(points, MARKERS, result.centres)


def sample_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sample's points in each cluster."""
    assigned = measurement_cluster_assignments(spark, root)
    counts = assigned.groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    # at most k rows per sample reach this window
    total = F.sum("n").over(Window.partitionBy("sample"))
    return counts.select("sample", "cluster_id", "n", (F.col("n") / total).alias("share"))


def time_course_of(counts: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mean and deviation of each cluster's share in the samples of a kind and
    day, from the number ``n`` of each sample's points in each cluster.

    A sample without points in a cluster has a share of 0 there. Such shares
    are never made into rows: they add nothing to a sum, and each adds the
    squared mean to the squared deviations."""
    counts = checkpoint(counts)
    clusters = [r.cluster_id for r in counts.select("cluster_id").distinct().collect()]  # at most k
    totals = counts.groupBy("sample").agg(F.sum("n").alias("total"))
    samples = totals.join(experiments.select("sample", "kind", "day").distinct(), "sample")
    shares = counts.join(samples, "sample").select("kind", "day", "cluster_id", (F.col("n") / F.col("total")).alias("share"))
    sizes = samples.groupBy("kind", "day").agg(F.count("*").alias("n_samples"))
    sums = shares.groupBy("kind", "day", "cluster_id").agg(F.sum("share").alias("sum"))
    means = (sizes.withColumn("cluster_id", F.explode(F.array(*map(F.lit, clusters)).cast("array<int>")))
             .join(sums, ["kind", "day", "cluster_id"], "left")
             .select("kind", "day", "cluster_id", "n_samples",
                     (F.coalesce("sum", F.lit(0.0)) / F.col("n_samples")).alias("mean_share")))
    away = F.col("share") - F.col("mean_share")
    spread = (shares.join(means, ["kind", "day", "cluster_id"]).groupBy("kind", "day", "cluster_id")
              .agg(F.sum(away * away).alias("squares"), F.count("*").alias("present")))
    absent = F.col("n_samples") - F.coalesce("present", F.lit(0))
    squares = F.coalesce("squares", F.lit(0.0)) + absent * F.col("mean_share") * F.col("mean_share")
    return means.join(spread, ["kind", "day", "cluster_id"], "left").select(
        "kind", "day", "cluster_id", "n_samples", "mean_share",
        F.sqrt(F.try_divide(squares, F.col("n_samples") - 1)).alias("sd_share"))


def population_time_course(spark: SparkSession, root: str) -> DataFrame:
    """How the share of each cell population develops over the days of the
    experiments, for each kind of tissue."""
    counts = measurement_cluster_assignments(spark, root).groupBy("sample", "cluster_id").agg(F.count("*").alias("n"))
    return time_course_of(counts, table(spark, root, "experiments"))


def researcher_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points credited to each researcher per cluster of the plain fit."""
    assigned = measurement_cluster_assignments(spark, root)
    per = assigned.groupBy("sample", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return credit_researchers(per, table(spark, root, "experiments"), ["cluster_id"])


def measurement_clusters_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Clusters refitted after dropping the farthest tenth of each cluster."""
    result, _ = trimmed_fit(_points(spark, root))
    return kmeans.summary_frame(spark, result, MARKERS)


def trimmed_cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """Points kept by the trim after the first fixed-box fit."""
    points = _points(spark, root)
    first = kmeans.fit(points, MARKERS, _box_starts(points, K, SEED, True), STEPS)
    return trim(points, first).select("sample", *MARKERS, "cluster_id", "distance")


def measurement_clusters_refit_all(spark: SparkSession, root: str) -> DataFrame:
    """The trimmed clustering with the refit run on all points."""
    result, _ = trimmed_fit(_points(spark, root), refit_on="all")
    return kmeans.summary_frame(spark, result, MARKERS)


def signal_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether the signal of a marker rose or fell while a sample was measured: the
    rank correlation of value and time. Faulty acquisitions stand out."""
    found = rank_correlation(signals_of(table(spark, root, "measurements")), ["sample", "marker"], "acq_time", "value")
    return found.withColumnRenamed("n", "n_cells")


# ---------------------------------------------------- result SQL (DuckDB)

_VALID = "fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000"

GATED_MEASUREMENT_POINTS_SQL = f"""
SELECT sample, ly6c, cd11b, sca1 FROM measurements
WHERE {_VALID} AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL
"""

SAMPLE_VALID_COUNTS_SQL = f"""
SELECT sample, count(*) AS total_rows, count(*) FILTER (WHERE {_VALID}) AS valid_rows
FROM measurements GROUP BY sample
"""

SAMPLE_RESEARCHERS_SQL = """
SELECT sample, researcher FROM (
  SELECT sample, trim(unnest(string_split(researchers, ';')), ' ') AS researcher FROM experiments)
WHERE researcher <> ''
"""

RESEARCHER_MEASUREMENT_COUNTS_SQL = f"""
WITH per_sample AS (SELECT sample, count(*) AS n FROM measurements WHERE {_VALID} GROUP BY sample),
r AS ({SAMPLE_RESEARCHERS_SQL})
SELECT researcher, sum(n)::BIGINT AS measurement_count
FROM per_sample JOIN r USING (sample) GROUP BY researcher
"""

MEASUREMENT_BOUNDS_SQL = f"""
WITH p AS ({GATED_MEASUREMENT_POINTS_SQL})
SELECT * FROM (
  SELECT 'ly6c' AS marker, min(ly6c) AS min_value, max(ly6c) AS max_value FROM p
  UNION ALL SELECT 'cd11b', min(cd11b), max(cd11b) FROM p
  UNION ALL SELECT 'sca1', min(sca1), max(sca1) FROM p) WHERE min_value IS NOT NULL
"""

INITIAL_CENTRES_SQL = f"""
WITH p AS ({GATED_MEASUREMENT_POINTS_SQL}),
b AS (SELECT min(ly6c) l0, max(ly6c) h0, min(cd11b) l1, max(cd11b) h1, min(sca1) l2, max(sca1) h2 FROM p),
j AS (SELECT range::INT AS j FROM range(1, 11))
SELECT j AS cluster_id,
  l0 + CAST(('0x' || substr(md5('0:' || j || ':0'), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 * (h0 - l0) AS ly6c,
  l1 + CAST(('0x' || substr(md5('0:' || j || ':1'), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 * (h1 - l1) AS cd11b,
  l2 + CAST(('0x' || substr(md5('0:' || j || ':2'), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 * (h2 - l2) AS sca1
FROM b, j WHERE l0 IS NOT NULL
"""

SIGNAL_DRIFT_SQL = f"""
WITH signals AS (
  UNPIVOT (SELECT sample, acq_time, {", ".join(ALL_MARKERS)} FROM measurements WHERE {_VALID} AND NOT isnan(acq_time))
  ON {", ".join(ALL_MARKERS)} INTO NAME marker VALUE value),
ranked AS (
  SELECT sample, marker,
         rank() OVER (PARTITION BY sample, marker ORDER BY acq_time)
         + (count(*) OVER (PARTITION BY sample, marker, acq_time) - 1) / 2 AS a,
         rank() OVER (PARTITION BY sample, marker ORDER BY value)
         + (count(*) OVER (PARTITION BY sample, marker, value) - 1) / 2 AS b
  FROM signals WHERE NOT isnan(value))
SELECT sample, marker, count(*) AS n_cells,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM ranked GROUP BY sample, marker
"""
