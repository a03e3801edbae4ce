"""Parsing landed CSV/JSON files into typed rows, conversion to Parquet and its report.

Each landed file is one row holding its whole text. A JSON body is parsed by Spark's JSON function,
a CSV body by Python's csv module, one file at a time. Both become an array of string maps, so
files with different columns land in one representation and are then typed by name. A file that
does not parse as a whole is quarantined with its path.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake import schemas

SOURCE_SCHEMAS = {
    "sales": schemas.LANDED_SALES,
    "customers": schemas.LANDED_CUSTOMERS,
    "products": schemas.LANDED_PRODUCTS,
}


@F.udf(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
def _csv_records(body: str | None) -> list[dict[str, str | None]] | None:
    """One map per record, empty fields NULL; None when the text breaks the format or a field count differs."""
    if body is None:
        return None
    csv.field_size_limit(2**31 - 1)
    try:
        lines = [line for line in csv.reader(io.StringIO(body, newline=""), strict=True) if line]
    except csv.Error:
        return None
    if not lines or any(len(line) != len(lines[0]) for line in lines):
        return None
    header = [name.strip() for name in lines[0]]
    return [dict(zip(header, (value or None for value in line))) for line in lines[1:]]


def _json_records(body: Column) -> Column:
    return F.from_json(body, T.ArrayType(T.MapType(T.StringType(), T.StringType())))


def parse_records(files: DataFrame) -> DataFrame:
    """Per landed file: ``records``, an array of field maps, NULL when the file does not parse."""
    fmt = F.lower(F.col("format"))
    recs = F.when(fmt == "json", _json_records(F.col("body"))) \
            .otherwise(_csv_records(F.when(fmt == "csv", F.col("body"))))
    return files.withColumn("records", recs)


def typed_field(m: Column, field: T.StructField) -> Column:
    raw = m.getItem(field.name)
    raw = F.when(raw != "", raw) if not isinstance(field.dataType, T.StringType) else raw
    dt_ = field.dataType
    if isinstance(dt_, T.DateType):
        v = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    elif isinstance(dt_, T.TimestampType):
        v = F.coalesce(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
                       F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")),
                       F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))
    elif isinstance(dt_, T.BooleanType):
        v = F.when(F.lower(raw) == "true", True).when(F.lower(raw) == "false", False)
    elif isinstance(dt_, T.StringType):
        v = raw
    else:
        v = raw.try_cast(dt_)
    return v.alias(field.name)


def typed_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per record of the parsed files, typed by ``schema``; bad values become NULL."""
    exploded = parsed.filter(F.col("records").isNotNull()).select(
        F.col("path").alias("source_path"), F.explode("records").alias("_m"))
    return exploded.select("source_path", *[typed_field(F.col("_m"), f) for f in schema.fields])


def convert_landed(spark: SparkSession, files: DataFrame, dst: str) -> dict[str, str]:
    """Convert every source's landed files to Snappy Parquet under ``dst/<source>``.

    Files that do not parse go to ``dst/quarantine`` with their path, source and format.
    Inputs are never rewritten. Returns the written folders.
    """
    parsed = parse_records(files.select("file_id", "path", "source", "format", "body"))
    out = {}
    for source, schema in SOURCE_SCHEMAS.items():
        rows = typed_rows(parsed.filter(F.col("source") == source), schema)
        path = f"{dst}/{source}"
        rows.write.mode("overwrite").option("compression", "snappy").parquet(path)
        out[source] = path
    quarantine = parsed.filter(F.col("records").isNull()).select("file_id", "path", "source", "format")
    qpath = f"{dst}/quarantine"
    quarantine.write.mode("overwrite").parquet(qpath)
    out["quarantine"] = qpath
    return out


def conversion_report(spark: SparkSession, files: DataFrame, dst: str) -> DataFrame:
    """Per landed file: records and bytes before and after conversion, and the size reduction.

    Each file's rows are written as their own Parquet output (partitioned by file id), so the
    bytes after conversion are read from the written files' metadata.
    """
    # Parse once into a staging table; the per-source conversions and the report read it.
    parse_records(files.select("file_id", "path", "source", "format", "body")) \
        .write.mode("overwrite").parquet(f"{dst}/parsed")
    parsed = spark.read.parquet(f"{dst}/parsed")
    written = f"{dst}/by_file"
    frames = []
    for source, schema in SOURCE_SCHEMAS.items():
        part = parsed.filter(F.col("source") == source)
        rows = typed_rows(part, schema).join(part.select(F.col("path").alias("source_path"), "file_id"),
                                             "source_path")
        rows.write.mode("overwrite").option("compression", "snappy").partitionBy("file_id") \
            .parquet(f"{written}/{source}")
        frames.append((f"{written}/{source}", T.StructType(
            [T.StructField("source_path", T.StringType()), *schema.fields,
             T.StructField("file_id", T.LongType())])))
    stored = None
    for folder, file_schema in frames:
        part = spark.read.schema(file_schema).parquet(folder).select(
            F.col("file_id").cast("long").alias("file_id"),
            F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_sz"))
        stored = part if stored is None else stored.unionByName(part)
    sizes = (stored.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_out"),
                                           F.collect_set(F.struct("_f", "_sz")).alias("_files")))
    sizes = sizes.select("file_id", "rows_out",
                         F.aggregate(F.col("_files"), F.lit(0).cast("long"),
                                     lambda acc, s: acc + s.getField("_sz")).alias("parquet_bytes"))
    report = parsed.join(sizes, "file_id", "left").select(
        "path", "source", "format",
        F.when(F.col("records").isNotNull(), F.size("records").cast("long")).alias("rows_in"),
        F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
        F.octet_length("body").cast("long").alias("source_bytes"),
        F.coalesce("parquet_bytes", F.lit(0)).cast("long").alias("parquet_bytes"))
    return report.withColumn("reduction_pct", F.round(
        (F.lit(1.0) - F.col("parquet_bytes") / F.col("source_bytes")) * 100, 2))


def normalize_types(df: DataFrame) -> DataFrame:
    """Give every column a simple type: dates and timestamps become 'yyyy-MM-dd' text.

    String, bigint, double and boolean columns are unchanged; other types become their string
    form. Names and order are kept.
    """
    keep = (T.StringType, T.LongType, T.DoubleType, T.BooleanType)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd")
        elif not isinstance(f.dataType, keep):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def normalize_folder(spark: SparkSession, src: str, dst: str) -> str:
    """Normalise every Parquet file under ``src`` into ``dst``; ``src`` is left untouched."""
    normalize_types(spark.read.option("mergeSchema", True).parquet(src)).write.mode("overwrite").parquet(dst)
    return dst
