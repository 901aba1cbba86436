import math
import os
import tempfile

import duckdb
import pytest

from orchard.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="orchard-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _exact(v):
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    return v


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _coarse_key(row):
    return repr(_coarse(row))


class Rows(list):
    """Rows compared as a multiset, doubles with a relative tolerance."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        a = sorted(self, key=_coarse_key)
        b = sorted(other, key=_coarse_key)
        return all(_close(x, y) for x, y in zip(a, b))

    __hash__ = None


def rows_of(df):
    return Rows(sorted((tuple(_exact(x) for x in r) for r in df.collect()), key=repr))


def duck_rows(root, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    return Rows(sorted((tuple(_exact(x) for x in r) for r in res), key=repr))


@pytest.fixture
def make_df(spark):
    def _make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return _make


@pytest.fixture
def tables_of(spark, tmp_path):
    """Write small hand-built tables as Parquet and return their folder."""
    def _write(**frames):
        folder = str(tmp_path / "tables")
        for name, df in frames.items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder
    return _write
