"""Merging the small files that repeated loads leave in the days of a partitioned table.

The new files are written to a folder beside the table first and their rows are counted against the old
ones. Only then do they replace the days, in one partition overwrite. That folder stays until the
replacement is complete, and the next run repeats a replacement that was cut short, so no row is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.sources import writers

#: Files have this size at least where a day holds as much, and about GOOD_BYTES otherwise.
LEAST_BYTES, GOOD_BYTES = 100 << 20, 150 << 20
KEYS = schemas.PARTITION_COLUMNS


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return [s.getPath().toString() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []]


def day_files(table: DataFrame) -> DataFrame:
    """Per day of a stored table: rows, files, small files and bytes. Reads no column of the rows."""
    files = table.groupBy(*KEYS, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*KEYS).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.count_if(F.col("size") < LEAST_BYTES).alias("small"),
                                    F.sum("size").alias("bytes"))


def _replace(spark: SparkSession, path: str, stage: str) -> None:
    """Put the staged days in place of the stored ones."""
    rows = writers.read_partitioned_parquet(spark, f"{stage}/rows")
    most = spark.read.parquet(f"{stage}/plan").agg(F.max(F.ceil(F.col("row_count") / F.col("parts")))).first()[0]
    # A task that gets two parts of a day still writes them to files of their own.
    (rows.repartition(*KEYS, "_part").drop("_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", most).partitionBy(*KEYS).parquet(path))
    spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").parquet(f"{stage}/done")


def finish_interrupted(spark: SparkSession, path: str) -> int:
    """Repeat replacements that an earlier run had begun but not completed; returns how many."""
    done = {p.rsplit("/", 2)[0] for p in _paths(spark, f"{path}-compaction/*/done/_SUCCESS")}
    begun = [s for s in (p.rsplit("/", 2)[0] for p in _paths(spark, f"{path}-compaction/*/verified/_SUCCESS")) if s not in done]
    for stage in begun:
        _replace(spark, path, stage)
    return len(begun)


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Merge the files of every day that has several small ones; returns each day's files before and after.

    A day keeps exactly its rows. Days whose files are large enough, or single, are not touched. Nobody
    else may write to the table meanwhile.
    """
    finish_interrupted(spark, path)
    stored = writers.read_partitioned_parquet(spark, path)
    stage = f"{path}-compaction/{uuid.uuid4().hex[:12]}"
    day_files(stored).withColumn("parts", F.greatest(F.lit(1), F.round(F.col("bytes") / GOOD_BYTES)).cast("int")).write.parquet(f"{stage}/plan")
    before = spark.read.schema("year string, month string, day string, row_count long, files long, small long, bytes long, parts int").parquet(f"{stage}/plan")
    chosen = before.where("small > 1")
    if not chosen.isEmpty():
        same = [stored[k].eqNullSafe(chosen[k]) for k in KEYS]
        part = F.floor(F.rand(7) * F.col("parts")).cast("int")
        rows = stored.join(F.broadcast(chosen.select(*KEYS, "parts")), same).select(*(stored[c] for c in stored.columns), part.alias("_part"))  # one row for each day
        rows.repartition(*KEYS, "_part").write.partitionBy(*KEYS).parquet(f"{stage}/rows")
        written = writers.read_partitioned_parquet(spark, f"{stage}/rows").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("row_count"))
        expected = chosen.select(*KEYS, "row_count")
        if not (expected.exceptAll(written).isEmpty() and written.exceptAll(expected).isEmpty()):
            raise RuntimeError(f"the rows of {stage} differ in number from those of {path}; nothing was replaced")
        expected.write.parquet(f"{stage}/verified")
        _replace(spark, path, stage)
    after = day_files(writers.read_partitioned_parquet(spark, path, stored.schema)).alias("a")
    old = before.select(*(F.col(k).alias(f"_{k}") for k in KEYS), F.col("files").alias("files_before"))
    return after.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]).select(
        *KEYS, "row_count", "files_before", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
