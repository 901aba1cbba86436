"""Co-expression and marker genes: against SQL, NumPy and the laws they keep."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.comparison import groups_against_rest
from orchard.operators.correlation import pairwise_correlations
from orchard.plans import genes as G
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["gene_coexpression", "differential_gene_expression"])
def test_jobs_match_sql(spark, data_root, tables, name):
    root = f"{data_root}/{tables}"
    got = rows_of(getattr(G, name)(spark, root))
    assert got == duck_rows(root, getattr(G, name.upper() + "_SQL"), ["patients", "gene_expression"])
    assert len(got) > 100


def test_scaling_a_gene_and_repeating_rows_change_nothing(spark, sf0001, tables_of):
    table = spark.read.parquet(f"{sf0001}/gene_expression.parquet")
    scaled = table.withColumn("expression_value", F.when(F.col("geneid") == 3, F.col("expression_value") * 8)
                              .otherwise(F.col("expression_value")).cast("float"))
    changed = tables_of(gene_expression=scaled.union(scaled.limit(50)))
    assert rows_of(G.gene_coexpression(spark, changed)) == rows_of(G.gene_coexpression(spark, sf0001))


def test_correlations_over_many_blocks_and_slices(spark):
    random = np.random.default_rng(3)
    table = random.normal(1000, 1, (60, 12)).round(3)
    table[:, 4], table[:, 5] = 1000.125, -2 * table[:, 3]  # one constant column, one that mirrors another
    held = random.random(table.shape) < .7
    cells = [(f"r{i}", j, float(table[i, j])) for i, j in np.argwhere(held).tolist()]
    df = spark.createDataFrame(cells, "who string, what int, much double")
    got = {(r.column_a, r.column_b): (r.n, r.correlation) for r in
           pairwise_correlations(df, "who", "what", "much", block_columns=5, slice_rows=16).collect()}
    assert len(got) == 66
    for (a, b), (n, correlation) in got.items():
        both = held[:, a] & held[:, b]
        assert n == both.sum()
        if 4 in (a, b):
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(table[both, a], table[both, b])[0, 1], abs=1e-9)
    assert got[3, 5][1] == pytest.approx(-1)
    assert pairwise_correlations(df.limit(0), "who", "what", "much").count() == 0


def test_variance_of_large_means_and_of_constant_sides(spark):
    values = [(i, 1, 1e9 + i % 3) for i in range(30)] + [(i, 2, 5.1 if i < 10 else 7.3) for i in range(30)] + [(0, 3, 1.0)]
    df = spark.createDataFrame([(str(u), i, float(v)) for u, i, v in values], "unit string, item int, value double")
    members = spark.createDataFrame([(str(i), "g") for i in range(10)] * 2 + [("29", "one")], "unit string, `group` string")
    everyone = spark.createDataFrame([(str(i),) for i in range(30)], "unit string")
    got = {(r.group, r.item): r for r in groups_against_rest(df, members, everyone).collect()}
    assert set(got) == {("g", 1), ("g", 2), ("one", 1), ("one", 2)}
    a, b = np.arange(10) % 3, np.arange(10, 30) % 3
    error = np.sqrt(a.var(ddof=1) / 10 + b.var(ddof=1) / 20)
    assert got["g", 1].t == pytest.approx((a.mean() - b.mean()) / error, rel=1e-6)
    assert got["g", 2].t is None and got["g", 2].difference == pytest.approx(-2.2)
    assert got["one", 1].t is None and got["one", 1].n_out == 29
