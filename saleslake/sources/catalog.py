"""Registering lake folders as named tables and refreshing their partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_by: Sequence[str] = (), fmt: str = "parquet",
                   database: str = "saleslake") -> str:
    """Register the files at ``path`` as table ``database.name`` with the declared schema.

    The declared schema wins over the files'; differences are logged. Partitioned tables get
    their existing partitions discovered.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    log_schema_drift(spark, name, path, schema, fmt, partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({_ddl(schema)}) USING {fmt}{part} LOCATION '{path}'")
    if partition_by:
        refresh_partitions(spark, name, database)
    return f"{database}.{name}"


def refresh_partitions(spark: SparkSession, name: str, database: str = "saleslake") -> None:
    """Pick up partition folders added since registration."""
    spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{name}")


def log_schema_drift(spark: SparkSession, name: str, path: str, schema: StructType,
                     fmt: str = "parquet", partition_by: Sequence[str] = ()) -> list[str]:
    """Log (and return) how the files' schema differs from the declared one.

    Partition columns are compared by name only: their values live in folder names.
    """
    try:
        found = spark.read.format(fmt).option("mergeSchema", True).load(path).schema
    except Exception as exc:
        log.warning("table %s: cannot read file schema at %s: %s", name, path, exc)
        return []
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    actual = {f.name: f.dataType.simpleString() for f in found.fields}
    drift = [f"missing in files: {c}" for c in declared if c not in actual]
    drift += [f"extra in files: {c}" for c in actual if c not in declared]
    drift += [f"type of {c}: files {actual[c]}, table {declared[c]}"
              for c in declared if c in actual and actual[c] != declared[c] and c not in partition_by]
    for d in drift:
        log.warning("table %s schema drift: %s", name, d)
    return drift


def table_summary(spark: SparkSession, name: str, partition_by: Sequence[str] = (),
                  database: str = "saleslake") -> DataFrame:
    """One row: table name, rows read by name, distinct partitions and column count."""
    table = spark.table(f"{database}.{name}")
    parts = (F.count_distinct(*[F.col(c) for c in partition_by]) if partition_by else F.lit(0))
    return table.agg(F.count(F.lit(1)).alias("row_count"), parts.cast("long").alias("partition_count")) \
        .select(F.lit(name).alias("table_name"), "row_count", "partition_count",
                F.lit(len(table.columns)).cast("int").alias("column_count"))
