"""Access to the Parquet tables a job reads.

Every job takes the folder holding ``<name>.parquet`` tables; nothing here
names a particular folder.  Column selection and filters written after
``table`` reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
