import pytest

from orchard.operators import itemsets as I
from orchard.plans import genes as G
from tests.conftest import duck_rows, rows_of

PAT = "id string, age int, gender string, postcode string, diseases string, drug_response string"
EXP = "patientid string, geneid int, expression_value float"


@pytest.fixture
def small(make_df, tables_of):
    pats = [("a", "leukemia lymphoma"), ("b", "leukemia"), ("c", "breast-cancer flu"),
            ("d", "lymphoma"), ("e", "prostate-cancer"), ("f", "flu"), ("g", None),
            ("h", "Leukemia  non-hodgkin-lymphoma")]
    p = make_df([(i, 1, "M", "2000", d, "") for i, d in pats], PAT)
    genes = {"a": [1, 2, 3], "b": [1, 2, 3], "c": [1, 2], "d": [1, 4], "e": [2], "f": [1, 2]}
    rows = [(pid, g, 2000000.0) for pid, gs in genes.items() for g in gs]
    rows += [("e", 1, 1250000.0), ("e", 1, 1250000.05), ("b", 1, None)]
    e = make_df(rows, EXP)
    return tables_of(patients=p, gene_expression=e)


def test_tokens(spark, small):
    got = rows_of(G.cancer_patients(spark, small))
    assert ("h", "non-hodgkin-lymphoma") in got and ("h", "Leukemia") not in got


def test_type_counts_gene_1(spark, small):
    got = rows_of(G.cancer_type_counts(spark, small, gene=1))
    assert [r[1:] for r in sorted(got)] == [("leukemia", 2), ("lymphoma", 2), ("breast-cancer", 1)]


def test_frequent_sets_example(spark, small):
    # h has no strong genes, so N = 5 and t = 1
    got = {tuple(r.items): r.support for r in G.frequent_gene_sets(spark, small).collect()}
    assert got == {(1,): 4, (2,): 4, (1, 2): 3, (3,): 2, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2,
                   (4,): 1, (1, 4): 1}
    rows = {tuple(r.items): r.support for r in G.frequent_gene_sets_row_support(spark, small).collect()}
    assert rows[(1,)] == 5 and rows[(2,)] == 5 and rows[(3,)] == 3 and rows[(1, 2)] == 3


def test_rules_example(spark, small):
    got = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 6)
           for r in G.gene_rules(spark, small).collect()}
    assert len(got) == 9
    assert got[((3,), (1, 2))] == 1.0 and got[((1,), (2,))] == 0.75
    assert got[((1, 2), (3,))] == round(2 / 3, 6)
    overlap = {(tuple(r.antecedent), tuple(r.itemset)): r.confidence
               for r in G.gene_rules_overlap(spark, small).collect()}
    assert overlap[((1, 4), (1, 2, 3))] == 2.0


def brute_force(baskets, t, max_size):
    from itertools import combinations
    counts = {}
    for items in baskets.values():
        for k in range(1, (max_size or len(items)) + 1):
            for c in combinations(sorted(items), k):
                counts[c] = counts.get(c, 0) + 1
    return {c: n for c, n in counts.items() if n >= t}


@pytest.mark.parametrize("max_size", [3, None])
def test_mining_equals_brute_force(spark, max_size):
    import random
    rnd = random.Random(3)
    # made-up baskets with correlated items
    baskets = {f"p{i}": set(rnd.sample(range(8), rnd.randint(1, 6))) for i in range(60)}
    df = spark.createDataFrame([(b, g) for b, gs in baskets.items() for g in gs], "patient string, gene int")
    th = spark.createDataFrame([(60, 12)], "n_patients long, t long")
    res, cached = I.frequent_itemsets(df, "patient", "gene", th, max_size=max_size)
    got = {tuple(r.items): r.support for r in res.collect()}
    I.release(cached)
    assert got == brute_force(baskets, 12, max_size)


def test_confidence_at_most_one(spark, sf001):
    assert all(r.confidence <= 1 + 1e-12 for r in G.gene_rules(spark, sf001).collect())


def test_roundtrip(spark, sf001):
    a = {(tuple(r.items), r.support) for r in G.frequent_gene_sets(spark, sf001).collect()}
    b = {(tuple(r.items), r.support) for r in G.itemset_file_roundtrip(spark, sf001).collect()}
    assert a == b


def test_approx_count(spark, sf001):
    n = G.cancer_patient_count(spark, sf001).first().n_patients
    est = G.approx_cancer_patient_count(spark, sf001).first().est_patients
    assert abs(est - n) <= 0.02 * n


@pytest.mark.parametrize("name", ["cancer_patients", "strong_gene_expression", "cancer_type_counts",
                                  "cancer_type_gene_counts", "cancer_patient_count",
                                  "frequent_gene_sets", "gene_rules",
                                  "frequent_gene_sets_row_support", "cancer_type_gene_sets",
                                  "gene_rules_overlap"])
def test_matches_result_sql(spark, sf001, name):
    sql = getattr(G, name.upper() + "_SQL")
    got = rows_of(getattr(G, name)(spark, sf001))
    assert got == duck_rows(sf001, sql, ["patients", "gene_expression"])
