"""File readers of the raw and processed zones: CSV, JSON, Parquet, partitioned folders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header CSV with quoted fields (quoted commas and newlines allowed)."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None,
              multiline: bool = True) -> DataFrame:
    """JSON files: one array (or object) per file with ``multiline``, else JSON Lines."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet file, folder or glob; ``columns`` prunes the scan."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with differing schemas, unioned by name; missing columns are NULL."""
    return spark.read.option("mergeSchema", True).parquet(path)


def read_partitioned(spark: SparkSession, root: str, fmt: str = "parquet",
                     schema: StructType | None = None, glob: str | None = None,
                     merge_schema: bool = False) -> DataFrame:
    """A table under ``root/year=YYYY/month=MM/day=DD/``; partition values stay strings.

    ``glob`` keeps only matching file names, so other formats or folder markers in the same
    folders are skipped.
    """
    reader = spark.read.format(fmt).option("basePath", root)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        reader = reader.option("multiLine", False)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(root)


def partition_date():
    """The date of a row's year/month/day partition (NULL when missing or invalid)."""
    return F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd")


def read_date_range(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                    schema: StructType | None = None) -> DataFrame:
    """Rows of the partitions whose date lies in ``[start, end]``; only those folders are read."""
    df = read_partitioned(spark, root, schema=schema)
    d = partition_date()
    return df.filter(d.between(F.lit(start), F.lit(end)))


def convert_to_parquet(spark: SparkSession, src: str, fmt: str, dst: str,
                       date_cols: Sequence[str] = ("date", "signup_date"),
                       schema: StructType | None = None) -> str:
    """Convert CSV (header) or JSON-array files under ``src`` to Snappy Parquet at ``dst``.

    Text columns named in ``date_cols`` become dates when they read as yyyy-MM-dd (else NULL);
    the source files are left untouched.
    """
    fmt = fmt.lower()
    if fmt == "csv":
        df = read_csv(spark, src, schema)
    elif fmt == "json":
        df = read_json(spark, src, schema, multiline=True)
    else:
        raise ValueError(f"unsupported source format {fmt!r}; use 'csv' or 'json'")
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in date_cols and f.dataType.simpleString() == "string":
            c = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))
        elif f.name in date_cols and f.dataType.simpleString() == "timestamp":
            c = F.to_date(c)
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("overwrite").option("compression", "snappy").parquet(dst)
    return dst
