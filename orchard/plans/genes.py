"""Gene expression: cancer patients, strong expression, gene sets and rules.

A disease token is a white-space separated word of ``diseases``; it is a
cancer token when it contains one of the cancer names below (case matters,
so ``non-hodgkin-lymphoma`` counts and ``Leukemia`` does not).  A gene is
strongly expressed for a patient when an expression value, held as a 32-bit
float, is strictly above the threshold; 1250000.05 is 1250000 as a float and
does not qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import itemsets as I
from orchard.operators.comparison import groups_against_rest
from orchard.operators.correlation import pairwise_correlations
from orchard.session import checkpoint, scratch_path
from orchard.sources import text
from orchard.sources.tables import table

# Substrings that make a disease token a cancer diagnosis.
CANCER_NAMES = ("breast-cancer", "prostate-cancer", "pancreatic-cancer", "leukemia", "lymphoma")
STRONG_THRESHOLD = 1250000.0
TYPE_COUNT_GENE = 42


# ---------------------------------------------------------------- operators

def cancer_tokens_of(patients: DataFrame) -> DataFrame:
    """(id, disease) per patients row and cancer token, repeats kept."""
    tokens = F.filter(F.split(F.col("diseases"), "\\s+", -1), lambda t: t != "")
    rows = patients.select("id", F.explode(tokens).alias("disease"))
    is_cancer = F.lit(False)
    for name in CANCER_NAMES:
        is_cancer = is_cancer | F.col("disease").contains(name)
    return rows.filter(is_cancer)


def strong_rows(expression: DataFrame, gene: int | None = None) -> DataFrame:
    cond = F.col("expression_value").cast("float") > F.lit(STRONG_THRESHOLD).cast("float")
    if gene is not None:
        cond = cond & (F.col("geneid") == gene)
    return expression.filter(cond)


def levels_of(expression: DataFrame) -> DataFrame:
    """A patient's level of each gene: the mean log2 of the distinct positive
    (and finite) values measured, so that repeated rows change nothing."""
    value = F.col("expression_value")
    distinct = (expression.filter((value > 0) & (value < float("inf")))
                .select("patientid", "geneid", "expression_value").distinct())
    return distinct.groupBy("patientid", "geneid").agg(F.avg(F.log2(value.cast("double"))).alias("level"))


def baskets_of(patients: DataFrame, expression: DataFrame, by_disease: bool = False) -> DataFrame:
    """Distinct (patient, gene) pairs of cancer patients, with the disease
    token as an extra key when ``by_disease``."""
    strong = strong_rows(expression).select(F.col("patientid").alias("patient"),
                                            F.col("geneid").alias("gene")).distinct()
    tokens = cancer_tokens_of(patients)
    if by_disease:
        keys = tokens.select("disease", F.col("id").alias("patient")).distinct()
        return keys.join(strong, "patient").select("disease", "patient", "gene")
    return strong.join(tokens.select(F.col("id").alias("patient")), "patient", "left_semi")


def thresholds_of(baskets: DataFrame, groups=()) -> DataFrame:
    n = baskets.groupBy(*groups).agg(F.countDistinct("patient").alias("n_patients"))
    return n.withColumn("t", I.support_threshold(F.col("n_patients")))


def mine(spark: SparkSession, patients: DataFrame, expression: DataFrame, max_size: int | None = 3,
         by_disease: bool = False, row_support: bool = False) -> DataFrame:
    """Frequent gene sets; the result is checkpointed (it is model-sized)
    so the per-level caches can be released."""
    groups = ["disease"] if by_disease else []
    baskets = baskets_of(patients, expression, by_disease)
    thresholds = thresholds_of(baskets, groups)
    ones = None
    if row_support:
        joined = (cancer_tokens_of(patients).select(F.col("id").alias("patient"))
                  .join(strong_rows(expression).select(F.col("patientid").alias("patient"),
                                                      F.col("geneid").alias("gene")), "patient"))
        ones = joined.groupBy("gene").agg(F.count(F.lit(1)).alias("support"))
    result, cached = I.frequent_itemsets(baskets, "patient", "gene", thresholds, groups,
                                         max_size, ones)
    try:
        return checkpoint(result)
    finally:
        I.release(cached)


# --------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, root: str):
    return table(spark, root, "patients"), table(spark, root, "gene_expression")


def cancer_patients(spark: SparkSession, root: str) -> DataFrame:
    """Each patients row's cancer tokens in long form."""
    return cancer_tokens_of(table(spark, root, "patients"))


def strong_gene_expression(spark: SparkSession, root: str, gene: int | None = TYPE_COUNT_GENE) -> DataFrame:
    """Expression rows strictly above the threshold, for one gene or all."""
    return strong_rows(table(spark, root, "gene_expression"), gene) \
        .select("patientid", "geneid", "expression_value")


def cancer_type_counts_of(patients: DataFrame, expression: DataFrame,
                          gene: int = TYPE_COUNT_GENE) -> DataFrame:
    # strong rows are counted per patient first, so the join sees one row
    # per patient rather than one per expression row
    per_patient = (strong_rows(expression, gene).groupBy("patientid")
                   .agg(F.count(F.lit(1)).alias("n")))
    joined = cancer_tokens_of(patients).join(
        per_patient, F.col("id") == F.col("patientid"))
    counts = joined.groupBy("disease").agg(F.sum("n").alias("patient_count"))
    # one row per cancer token: a small, bounded ranking
    w = Window.orderBy(F.col("patient_count").desc(), F.col("disease").asc())
    return counts.select(F.row_number().over(w).alias("rank"), "disease", "patient_count")


def cancer_type_counts(spark: SparkSession, root: str, gene: int = TYPE_COUNT_GENE) -> DataFrame:
    """Join rows per cancer token among strong expressers of one gene."""
    return cancer_type_counts_of(*_inputs(spark, root), gene)


def cancer_type_gene_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per (cancer token, strongly expressed gene)."""
    b = baskets_of(*_inputs(spark, root), by_disease=True)
    return b.groupBy("disease", F.col("gene").alias("geneid")).agg(
        F.count(F.lit(1)).alias("n_patients"))


def cancer_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """N, the cancer patients with a strongly expressed gene, and floor(0.3 N)."""
    t = thresholds_of(baskets_of(*_inputs(spark, root)))
    return t.select(F.col("n_patients").cast("long"), F.col("t").alias("min_support"))


def approx_cancer_patient_count(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Sketch-based (HyperLogLog++) estimate of N; no distinct shuffle."""
    patients, expression = _inputs(spark, root)
    strong = strong_rows(expression).select(F.col("patientid").alias("patient"))
    cancer = cancer_tokens_of(patients).select(F.col("id").alias("patient"))
    both = strong.join(cancer, "patient", "left_semi")
    return both.agg(F.approx_count_distinct("patient", rsd).cast("long").alias("est_patients"))


def gene_coexpression(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two genes' levels over the patients with both: the
    edges of a co-expression network, weak and negative ones included."""
    pairs = pairwise_correlations(levels_of(table(spark, root, "gene_expression")), "patientid", "geneid", "level")
    return pairs.select(F.col("column_a").alias("gene_a"), F.col("column_b").alias("gene_b"),
                        F.col("n").alias("n_patients"), "correlation")


def differential_gene_expression(spark: SparkSession, root: str) -> DataFrame:
    """Each gene's level in patients with a cancer type against all others, to
    find the type's marker genes. Patients whose diseases are unknown (null)
    take no part; those without any disease do."""
    patients, expression = _inputs(spark, root)
    values = levels_of(expression).select(F.col("patientid").alias("unit"), F.col("geneid").alias("item"),
                                          F.col("level").alias("value"))
    members = cancer_tokens_of(patients).select(F.col("id").alias("unit"), F.col("disease").alias("group"))
    everyone = patients.filter(F.col("diseases").isNotNull()).select(F.col("id").alias("unit"))
    return groups_against_rest(values, members, everyone).select(
        F.col("group").alias("disease"), F.col("item").alias("geneid"), F.col("n_in").alias("n_with"),
        F.col("n_out").alias("n_without"), F.col("mean_in").alias("mean_with"), F.col("mean_out").alias("mean_without"),
        F.col("difference").alias("log2_fold_change"), F.col("t").alias("t_stat"))


def frequent_gene_sets(spark: SparkSession, root: str) -> DataFrame:
    """Gene sets of size 1-3 expressed together in >= 30% of cancer patients."""
    return mine(spark, *_inputs(spark, root))


def frequent_gene_sets_row_support(spark: SparkSession, root: str) -> DataFrame:
    """As frequent_gene_sets, one-gene support counted in join rows."""
    return mine(spark, *_inputs(spark, root), row_support=True)


def frequent_gene_sets_uncapped(spark: SparkSession, root: str) -> DataFrame:
    """Frequent gene sets of every size."""
    return mine(spark, *_inputs(spark, root), max_size=None)


def cancer_type_gene_sets(spark: SparkSession, root: str) -> DataFrame:
    """Gene sets of size 1-3 mined within each cancer token."""
    return mine(spark, *_inputs(spark, root), by_disease=True) \
        .select("disease", "items", "size", "support")


def gene_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules R => S - R between frequent sets, confidence >= 0.6."""
    return I.association_rules(frequent_gene_sets(spark, root)) \
        .select("antecedent", "consequent", "confidence")


def gene_rules_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Rules pairing each set with any larger frequent set sharing a gene."""
    return I.association_rules(frequent_gene_sets(spark, root), match="overlap")


def itemset_file_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the frequent sets as ragged tab-separated text, read them back."""
    folder = scratch_path(spark, "itemsets")
    text.write_itemsets(frequent_gene_sets(spark, root), folder)
    return text.read_itemsets(spark, folder)


# ---------------------------------------------------- result SQL (DuckDB)

_TOKENS_SQL = """
tok AS (
  SELECT id, disease FROM (
    SELECT id, unnest(regexp_split_to_array(diseases, '\\s+')) AS disease FROM patients)
  WHERE disease <> '' AND (contains(disease, 'breast-cancer') OR contains(disease, 'prostate-cancer')
     OR contains(disease, 'pancreatic-cancer') OR contains(disease, 'leukemia')
     OR contains(disease, 'lymphoma')))
"""

CANCER_PATIENTS_SQL = "WITH " + _TOKENS_SQL + "SELECT id, disease FROM tok"

STRONG_GENE_EXPRESSION_SQL = """
SELECT patientid, geneid, expression_value FROM gene_expression
WHERE geneid = 42 AND CAST(expression_value AS FLOAT) > CAST(1250000 AS FLOAT)
"""

CANCER_TYPE_COUNTS_SQL = "WITH " + _TOKENS_SQL + """,
c AS (SELECT t.disease, count(*) AS patient_count
      FROM tok t JOIN gene_expression g ON g.patientid = t.id
      WHERE g.geneid = 42 AND g.expression_value > CAST(1250000 AS FLOAT) GROUP BY t.disease)
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, disease) AS INT) AS rank,
       disease, patient_count FROM c
"""

_BASKETS_SQL = _TOKENS_SQL + """,
strong AS (SELECT DISTINCT patientid AS patient, geneid AS gene FROM gene_expression
           WHERE expression_value > CAST(1250000 AS FLOAT)),
b AS (SELECT * FROM strong WHERE patient IN (SELECT id FROM tok)),
n AS (SELECT count(DISTINCT patient) AS n_patients, CAST(floor(0.3 * count(DISTINCT patient)) AS BIGINT) AS t FROM b)
"""

CANCER_TYPE_GENE_COUNTS_SQL = "WITH " + _BASKETS_SQL + """
SELECT t.disease, s.gene AS geneid, count(DISTINCT s.patient) AS n_patients
FROM (SELECT DISTINCT id, disease FROM tok) t JOIN strong s ON s.patient = t.id
GROUP BY 1, 2
"""

CANCER_PATIENT_COUNT_SQL = "WITH " + _BASKETS_SQL + """
SELECT n_patients, t AS min_support FROM n
"""

FREQUENT_GENE_SETS_SQL = "WITH " + _BASKETS_SQL + """,
s1 AS (SELECT [gene] AS items, count(*) AS support FROM b GROUP BY gene),
s2 AS (SELECT [x.gene, y.gene] AS items, count(*) AS support FROM b x JOIN b y
       ON x.patient = y.patient AND x.gene < y.gene GROUP BY x.gene, y.gene),
s3 AS (SELECT [x.gene, y.gene, z.gene] AS items, count(*) AS support FROM b x
       JOIN b y ON x.patient = y.patient AND x.gene < y.gene
       JOIN b z ON y.patient = z.patient AND y.gene < z.gene GROUP BY x.gene, y.gene, z.gene),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INT) AS size, support FROM alls, n WHERE support >= n.t
"""

GENE_RULES_SQL = "WITH fs AS (" + FREQUENT_GENE_SETS_SQL + """)
SELECT r.items AS antecedent, list_filter(s.items, lambda x: NOT list_contains(r.items, x)) AS consequent,
       CAST(s.support AS DOUBLE) / r.support AS confidence
FROM fs r JOIN fs s ON r.size < s.size AND list_has_all(s.items, r.items)
WHERE CAST(s.support AS DOUBLE) / r.support >= 0.6
"""

FREQUENT_GENE_SETS_ROW_SUPPORT_SQL = "WITH " + _BASKETS_SQL + """,
r1 AS (SELECT [g.geneid] AS items, count(*) AS support
       FROM tok t JOIN gene_expression g ON g.patientid = t.id
       WHERE g.expression_value > CAST(1250000 AS FLOAT) GROUP BY g.geneid),
s2 AS (SELECT [x.gene, y.gene] AS items, count(*) AS support FROM b x JOIN b y
       ON x.patient = y.patient AND x.gene < y.gene GROUP BY x.gene, y.gene),
s3 AS (SELECT [x.gene, y.gene, z.gene] AS items, count(*) AS support FROM b x
       JOIN b y ON x.patient = y.patient AND x.gene < y.gene
       JOIN b z ON y.patient = z.patient AND y.gene < z.gene GROUP BY x.gene, y.gene, z.gene),
alls AS (SELECT * FROM r1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INT) AS size, support FROM alls, n WHERE support >= n.t
"""

CANCER_TYPE_GENE_SETS_SQL = "WITH " + _TOKENS_SQL + """,
strong AS (SELECT DISTINCT patientid AS patient, geneid AS gene FROM gene_expression
           WHERE expression_value > CAST(1250000 AS FLOAT)),
b AS (SELECT DISTINCT t.disease, s.patient, s.gene FROM tok t JOIN strong s ON s.patient = t.id),
n AS (SELECT disease, CAST(floor(0.3 * count(DISTINCT patient)) AS BIGINT) AS t FROM b GROUP BY disease),
s1 AS (SELECT disease, [gene] AS items, count(*) AS support FROM b GROUP BY disease, gene),
s2 AS (SELECT x.disease, [x.gene, y.gene] AS items, count(*) AS support FROM b x JOIN b y
       ON x.disease = y.disease AND x.patient = y.patient AND x.gene < y.gene
       GROUP BY x.disease, x.gene, y.gene),
s3 AS (SELECT x.disease, [x.gene, y.gene, z.gene] AS items, count(*) AS support FROM b x
       JOIN b y ON x.disease = y.disease AND x.patient = y.patient AND x.gene < y.gene
       JOIN b z ON y.disease = z.disease AND y.patient = z.patient AND y.gene < z.gene
       GROUP BY x.disease, x.gene, y.gene, z.gene),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT a.disease, a.items, CAST(len(a.items) AS INT) AS size, a.support
FROM alls a JOIN n USING (disease) WHERE a.support >= n.t
"""

GENE_RULES_OVERLAP_SQL = "WITH fs AS (" + FREQUENT_GENE_SETS_SQL + """)
SELECT r.items AS antecedent, s.items AS itemset,
       list_filter(s.items, lambda x: NOT list_contains(r.items, x)) AS consequent,
       CAST(s.support AS DOUBLE) / r.support AS confidence
FROM fs r JOIN fs s ON r.size < s.size AND list_has_any(s.items, r.items)
WHERE CAST(s.support AS DOUBLE) / r.support >= 0.6
"""

_LEVELS_SQL = """levels AS (
  SELECT patientid, geneid, avg(log2(v::DOUBLE)) AS level
  FROM (SELECT DISTINCT patientid, geneid, expression_value AS v FROM gene_expression WHERE expression_value > 0)
  GROUP BY ALL)"""

GENE_COEXPRESSION_SQL = f"""
WITH {_LEVELS_SQL}
SELECT a.geneid AS gene_a, b.geneid AS gene_b, count(*) AS n_patients,
       CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level) THEN corr(a.level, b.level) END AS correlation
FROM levels a JOIN levels b ON a.patientid = b.patientid AND a.geneid < b.geneid
GROUP BY ALL HAVING count(*) >= 2
"""

DIFFERENTIAL_GENE_EXPRESSION_SQL = f"""
WITH {_LEVELS_SQL}, tokens AS ({CANCER_PATIENTS_SQL}),
sides AS (
  SELECT disease, id, (id, disease) IN (SELECT (id, disease) FROM tokens) AS inside
  FROM (SELECT DISTINCT id FROM patients WHERE diseases IS NOT NULL), (SELECT DISTINCT disease FROM tokens)),
m AS (
  SELECT disease, geneid, count(*) FILTER (inside) AS n_with, count(*) FILTER (NOT inside) AS n_without,
         avg(level) FILTER (inside) AS mean_with, avg(level) FILTER (NOT inside) AS mean_without,
         var_samp(level) FILTER (inside) AS v, var_samp(level) FILTER (NOT inside) AS w
  FROM sides JOIN levels ON id = patientid GROUP BY ALL)
SELECT disease, geneid, n_with, n_without, mean_with, mean_without, mean_with - mean_without AS log2_fold_change,
       CASE WHEN v + w > 0 THEN (mean_with - mean_without) / sqrt(v / n_with + w / n_without) END AS t_stat
FROM m WHERE n_with > 0 AND n_without > 0
"""
