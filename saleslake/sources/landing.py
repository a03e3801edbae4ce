"""Landing raw batches in the raw zone and the manifest of what landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import schemas, session
from saleslake.sources.writers import EXACT_CSV

LANDING_FORMATS = ("json", "csv")


def land_batches(df: DataFrame, root: str, source: str = "sales", fmt: str = "json") -> str:
    """Append rows as text files under ``root/source=<source>/year=/month=/day=``.

    The folders come from each row's own year, month and day; JSON Lines by default, CSV with
    a header on request. The text is compressed, as it repeats every column name in every row. Any
    other format raises before anything is written. Returns the folder.
    """
    fmt = (fmt or "json").lower()
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unsupported landing format {fmt!r}; use one of {LANDING_FORMATS}")
    path = f"{root.rstrip('/')}/source={source}"
    writer = (df.hint("rebalance", *schemas.PARTITION_COLUMNS).write.mode("append")
              .option("compression", "gzip").partitionBy(*schemas.PARTITION_COLUMNS))
    with session.scoped_conf(df.sparkSession, session.WRITE_CONF):
        if fmt == "json":
            writer.option("ignoreNullFields", False).json(path)
        else:
            writer.options(**EXACT_CSV).csv(path)
    return path


def read_landed(spark, path: str, fmt: str = "json", schema=schemas.PURCHASES) -> DataFrame:
    """Read a landed folder back with the declared schema (partition values stay text)."""
    reader = spark.read.schema(schema).option("basePath", path)
    if fmt == "csv":
        return reader.options(**EXACT_CSV, multiLine=True).csv(path)
    return reader.json(path)


def ingestion_manifest(df: DataFrame, source: str = "sales", fmt: str = "json") -> DataFrame:
    """One row per landed (year, month, day): record count and Success/Failed status."""
    agg = df.groupBy(*schemas.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("record_count"))
    return agg.select(F.lit(source).alias("source"), *schemas.PARTITION_COLUMNS,
                      F.lit(fmt.lower()).alias("format"), "record_count",
                      F.when(F.col("record_count") > 0, "Success").otherwise("Failed").alias("status"))
