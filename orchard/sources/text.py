"""Delimited text readers and writers.

Readers take declared schemas and never infer.  Ragged and positional
formats are parsed with ``split`` and ``try_cast`` so a malformed field
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.sources import schemas


def _struct(spark: SparkSession, schema) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def read_tsv_records(spark: SparkSession, paths, schema) -> DataFrame:
    """Headerless tab-separated records; each field trimmed of spaces and
    cast to its declared type; lines with another field count are skipped.

    Lines are not stripped before splitting, so an empty last field still
    counts as a field."""
    st = _struct(spark, schema)
    lines = spark.read.text(paths if isinstance(paths, (list, tuple)) else [paths])
    fields = F.split("value", "\t", -1)
    rows = lines.select(fields.alias("f")).filter(F.size("f") == len(st.fields))
    cols = [F.trim(F.col("f")[i]).try_cast(fld.dataType).alias(fld.name)
            for i, fld in enumerate(st.fields)]
    return rows.select(*cols)


def read_csv_projected(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    """A CSV file or folder of CSV files with headers, typed by position,
    keeping ``columns``."""
    return spark.read.csv(path, header=True, schema=_struct(spark, schema)).select(*columns)


def read_csv_required(spark: SparkSession, path: str, schema, required) -> DataFrame:
    """Comma-separated text with a header line; quotes are not special.
    Rows lacking any ``required`` field are dropped."""
    df = spark.read.csv(path, header=True, schema=_struct(spark, schema), quote="",
                        mode="PERMISSIVE")
    return df.dropna(subset=list(required))


def read_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV lines ``id,x1,...,xd`` as (id, features array<double>)."""
    parts = F.split(F.col("value"), ",", -1)
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    values = F.transform(F.slice(parts, 2, F.size(parts)), lambda x: F.trim(x).try_cast("double"))
    return lines.select(F.trim(parts[0]).alias("id"), values.alias("features"))


def write_feature_matrix(df: DataFrame, path: str) -> None:
    line = F.concat_ws(",", F.col("id"), F.array_join(F.col("features").cast("array<string>"), ","))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_itemsets(df: DataFrame, path: str) -> None:
    """Lines ``support<TAB>i1<TAB>i2...<TAB>`` (items ascending, trailing
    tab), in descending support."""
    line = F.concat(F.col("support").cast("string"), F.lit("\t"),
                    F.array_join(F.array_sort("items").cast("array<string>"), "\t"), F.lit("\t"))
    (df.orderBy(F.col("support").desc()).select(line.alias("value"))
     .write.mode("overwrite").text(path))


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Ragged tab-separated itemset lines as (support long, items array<int>)."""
    parts = F.split(F.col("value"), "\t", -1)
    items = F.filter(F.slice(parts, 2, F.size(parts)), lambda x: F.trim(x) != "")
    return (spark.read.text(path).filter(F.length(F.trim("value")) > 0)
            .select(F.trim(parts[0]).try_cast("long").alias("support"),
                    F.transform(items, lambda x: F.trim(x).try_cast("int")).alias("items")))


#: Tables that text files can hold: their reader and what it is told.
TEXT_TABLES = {
    "photos": (read_tsv_records, schemas.PHOTOS),
    "places": (read_tsv_records, schemas.PLACES),
    "measurements": (read_csv_projected, schemas.MEASUREMENTS, ["sample", "fsc_a", "ssc_a"]),
    "experiments": (read_csv_projected, schemas.EXPERIMENTS, ["sample", "researchers"]),
    "patients": (read_csv_required, schemas.PATIENTS, ["id"]),
    "gene_expression": (read_csv_required, schemas.EXPRESSION, ["patientid", "geneid", "expression_value"]),
}


def text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from the text file, or folder of text files, of that
    name in the folder ``root``."""
    read, *how = TEXT_TABLES[name]
    return read(spark, f"{root.rstrip('/')}/{name}", *how)


def in_order(df: DataFrame, *order) -> DataFrame:
    """All rows in one sorted partition, which is written as one file. Only for
    reports and files that must be whole; the sort spills to disk."""
    return df.repartition(1).sortWithinPartitions(*order)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite",
                    header: bool = False) -> None:
    """Delimited text; arrays are rendered as ``[a, b]``.
    ``mode="overwrite"`` replaces earlier output at ``path``."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.concat(F.lit("["), F.array_join(F.col(f.name).cast("array<string>"), ", "),
                                 F.lit("]")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode(mode).option("sep", sep).option("header", header).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file as (line_no, line) in file order.

    ``line_no`` increases with file order (split index in the upper bits,
    position within the split below), which is what ordered parsers such
    as the keyword-block reader need; it is not consecutive."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        F.col("value").alias("line"))


def write_keyed_blocks(blocks: DataFrame, path: str, order=("name", "birthday")) -> None:
    """One text file of blocks (column ``block``) separated by a blank line
    (CR LF line ends)."""
    (in_order(blocks, *order).select("block")
     .write.mode("overwrite").option("lineSep", "\r\n\r\n").text(path))
