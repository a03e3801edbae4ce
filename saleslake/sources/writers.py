"""Writers of the lake's processed and curated zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from saleslake import session

# CSV that reads back as written: outer spaces stay, quotes are doubled, and NULL has a mark of its
# own (a control character that text does not hold), so it differs from the empty string.
EXACT_CSV = {"header": True, "escape": '"', "quoteAll": True, "nullValue": "\x01", "emptyValue": "",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, max_records_per_file: int = 5_000_000) -> str:
    """Write Snappy Parquet partitioned by ``by``.

    A rebalance on the partition columns gathers each partition's rows into few tasks; adaptive
    execution splits a partition that is too big for one task (a busy day) and packs small ones
    together, so files come out near the advisory size without a hand-tuned count. ``dynamic``
    overwrites only the partitions present in ``df``.
    """
    writer = (df.hint("rebalance", *by).write.mode(mode)
              .option("compression", "snappy")
              .option("maxRecordsPerFile", max_records_per_file)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
              .partitionBy(*by))
    with session.scoped_conf(df.sparkSession, session.WRITE_CONF):
        writer.parquet(path)
    return path


def read_partitioned_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                             text_partitions: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Read a partitioned Parquet table with partition values kept as written.

    With ``schema`` every column takes its declared type. Without it the file schema is used and
    the ``text_partitions`` columns are declared as strings, so '03' stays '03' whatever the
    session's partition type inference says.
    """
    reader = spark.read.option("basePath", path)
    if schema is None:
        inferred = reader.parquet(path).schema
        parts = [c for c in text_partitions if c in inferred.fieldNames()]
        schema = StructType([f for f in inferred.fields if f.name not in parts]
                            + [StructField(c, StringType()) for c in parts])
    return reader.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Export rows as CSV files with a header line (overwriting); NULL is an empty field, an empty string ``""``."""
    df.write.mode("overwrite").options(**{**EXACT_CSV, "quoteAll": False, "nullValue": "", "emptyValue": '""'}).csv(path)
    return path
