"""Generic relational helpers: shares of a total, ordinal sorts, top-k, previews and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import money


def share_of_total(df: DataFrame, value: str, out: str, by: Sequence[str] = (),
                   integer_value: bool = True) -> DataFrame:
    """``value * 100 / sum(value)``, half-up to two places, overall or within ``by``.

    Meant for aggregated rows (a handful of bands, regions or methods): the total is a window
    sum over those rows, so the raw data is never revisited.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*[F.col(c) for c in by]))
    if integer_value:
        share = money.pct2(F.col(value), total)
    else:
        share = F.round(F.col(value) * 100.0 / total, 2)
    return df.withColumn(out, share)


def ordinal(col: str, order: Sequence[str]) -> Column:
    """Position of ``col`` in a business order; other values (and NULL) sort last."""
    expr = None
    for i, value in enumerate(order):
        expr = F.when(F.col(col) == value, F.lit(i)) if expr is None else expr.when(F.col(col) == value, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def sort_by_ordinal(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Sort rows by a business order of category values."""
    return df.orderBy(ordinal(col, order), F.col(col).asc_nulls_last())


def top_k(df: DataFrame, by: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sort by ``by`` (Columns with directions) and keep the first ``k`` rows.

    With a limit Spark plans a distributed top-k (each task keeps its best ``k``).
    """
    out = df.orderBy(*by)
    return out.limit(k) if k is not None else out


def ranked_top_k(df: DataFrame, by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``by`` with a 1-based rank column first.

    The limit runs first, so the numbering window sees only ``k`` rows.
    """
    best = df.orderBy(*by).limit(k)
    w = Window.orderBy(*by)
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def preview(df: DataFrame, columns: Sequence[str] | None = None, n: int = 10,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """A projection of at most ``n`` rows, optionally ordered."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
