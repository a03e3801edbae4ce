"""Exact quantiles by linear interpolation between order statistics, without gathering a group.

The quantile at probability q is the value at zero-based position p = (n - 1) * q of the sorted
values; between neighbours it is (ceil(p) - p) * lower + (p - floor(p)) * upper.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer,
so one large group (the whole customer table) ends up in one task. Here an approximate sketch
(``percentile_approx``, mergeable, rank error at most n / accuracy) first brackets each target
rank by two values a <= b. One more aggregation pass counts the values below a and equal to a
or b and collects only the values strictly between them, at most a few n / accuracy per
quantile; the exact order statistics are then read from those counts and that short sorted
list. The sketch's rank error bound (n / accuracy) makes the bracket hold for groups of at least
``accuracy`` values; smaller groups use their minimum and maximum as the bracket. The bracket is
still checked, and a violated bracket raises rather than returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20000


def _bracket_probs(q: float, accuracy: int) -> tuple[float, float]:
    margin = 3.0 / accuracy
    return max(0.0, q - margin), min(1.0, q + margin)


def _long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    if len(cols) == 1:
        out = df.select(*by, F.lit(cols[0]).alias("feature"), F.col(cols[0]).cast("double").alias("_x"))
    else:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("_x")) for c in cols])
        out = df.select(*by, F.inline(pairs))
    return out.filter(F.col("_x").isNotNull())


def key_known(by: Sequence[str]) -> Column:
    """Whether all group columns of a row have a value."""
    return reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in by), F.lit(True))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of each column in ``cols`` (NULLs ignored), per group of ``by``, such as a few labels.

    One row per (``by``..., ``feature``) with columns ``q0``.. ``q{m-1}`` for the ``probs``.
    """
    probs = [float(p) for p in probs]
    keys = [*by, "feature"]
    values = _long_values(df, cols, by)
    flat = [p for q in probs for p in _bracket_probs(q, accuracy)]
    approx = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_mn"),
                                       F.max("_x").alias("_mx"),
                                       F.percentile_approx("_x", flat, accuracy).alias("_ab"))
    # The sketch brackets a rank only when n >= accuracy; a smaller group is bracketed by its
    # minimum and maximum instead, so it holds fewer than ``accuracy`` values either way.
    whole = F.array(*[F.col("_mn") if j % 2 == 0 else F.col("_mx") for j in range(len(flat))])
    brackets = approx.select(*keys, "_n", F.when(F.col("_n") < accuracy, whole)
                             .otherwise(F.col("_ab")).alias("_ab"))
    x = F.col("_x")
    aggs = []
    for i in range(len(probs)):
        a, b = F.col("_ab")[2 * i], F.col("_ab")[2 * i + 1]
        aggs += [F.count_if(x < a).alias(f"_lt{i}"), F.count_if(x == a).alias(f"_ea{i}"),
                 F.count_if(x <= b).alias(f"_le{i}"), F.count_if(x == b).alias(f"_eb{i}"),
                 F.array_sort(F.collect_list(F.when((x > a) & (x < b), x))).alias(f"_in{i}")]
    # The brackets are one row per group and column: hand them to every value as a scalar map, so
    # that the values of a group are never gathered for a join. Rows without a group are left out.
    key = F.struct(*keys)
    table = brackets.where(key_known(by)).agg(F.map_from_entries(F.collect_list(
        F.struct(key.alias("k"), F.struct("_n", "_ab").alias("v")))).alias("m")).scalar()
    joined = values.where(key_known(by)).withColumn("_b", table).withColumn("_b", F.element_at(F.col("_b"), key)) \
        .select(*keys, "_x", F.col("_b._n").alias("_n"), F.col("_b._ab").alias("_ab"))
    counted = joined.groupBy(*keys, "_n", "_ab").agg(*aggs)
    out = [*[F.col(k) for k in keys]]
    for i, q in enumerate(probs):
        out.append(_interpolate(i, q).alias(f"q{i}"))
    return counted.select(*out)


def _interpolate(i: int, q: float) -> Column:
    n = F.col("_n")
    a, b = F.col("_ab")[2 * i], F.col("_ab")[2 * i + 1]
    lt, ea, le, eb, inner = (F.col(f"_lt{i}"), F.col(f"_ea{i}"), F.col(f"_le{i}"), F.col(f"_eb{i}"),
                             F.col(f"_in{i}"))
    pos = (n - 1).cast("double") * F.lit(q)
    lo, hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")

    def at(rank: Column) -> Column:
        start = lt + ea
        return (F.when(rank < start, a)
                 .when(rank >= le - eb, b)
                 .otherwise(F.element_at(inner, (rank - start + 1).cast("int"))))

    valid = (lt <= lo) & (hi <= le - 1)
    v_lo, v_hi = at(lo), at(hi)
    value = F.when(lo == hi, v_lo).when(v_lo == v_hi, v_lo).otherwise(
        (hi.cast("double") - pos) * v_lo + (pos - lo.cast("double")) * v_hi)
    return F.when(n == 0, F.lit(None).cast("double")).when(valid, value).otherwise(
        F.raise_error(F.lit("quantile bracket missed its rank; raise the accuracy")).cast("double"))


def exact_quantile_value(df: DataFrame, col: str, prob: float):
    """A scalar-subquery Column holding one exact quantile of ``col`` over all rows."""
    return exact_quantiles(df, [col], [prob]).select("q0").scalar()
