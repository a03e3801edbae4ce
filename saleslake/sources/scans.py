"""Which files a finished query really opened, read from its executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from saleslake import schemas


def _scans(plan) -> Iterator:
    """The file scans of an executed plan, in its adaptive stages as well."""
    kind = plan.getClass().getSimpleName()
    if kind == "FileSourceScanExec":
        yield plan
    elif kind == "AdaptiveSparkPlanExec":
        found = list(_scans(plan.executedPlan()))
        # Stages without rows leave the final plan, though they have read their files.
        yield from found or _scans(plan.initialPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _scans(plan.plan())
    for group in (plan.children(), plan.subqueries()):
        for i in range(group.size()):
            yield from _scans(group.apply(i))


def files_read(df: DataFrame) -> dict[str, int]:
    """Path and bytes read of every file that the scans of ``df`` opened.

    ``df`` must have been run itself, for example by ``collect()``; a write is a query of its own.
    """
    found = {}
    for scan in _scans(df._jdf.queryExecution().executedPlan()):
        parts = scan.inputRDDs().head().filePartitions()
        for i in range(parts.size()):
            for file in parts.apply(i).files():
                path = file.filePath().toString()
                found[path] = found.get(path, 0) + file.length()
    return found


def partitions_read(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Files and bytes that ``df`` read in each partition (year, month, day) of the tables behind it."""
    rows: dict[tuple, list[int]] = {}
    for path, size in files_read(df).items():
        values = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
        own = rows.setdefault(tuple(values.get(c) for c in schemas.PARTITION_COLUMNS), [0, 0])
        own[0] += 1
        own[1] += size
    return spark.createDataFrame([(*key, *sizes) for key, sizes in rows.items()],
                                 ", ".join(f"{c} string" for c in schemas.PARTITION_COLUMNS) + ", files_read long, bytes_read long")
