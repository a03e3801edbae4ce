"""Data-quality checks, cleaning rules and the rejected-row quarantine for raw sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import money


def _positive(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) > 0)


def cleaning_rules() -> list[tuple[str, Column]]:
    """Ordered (reason, passes) pairs; a row is accepted when it passes every rule."""
    return [
        ("missing_transaction_id", F.col("transaction_id").isNotNull()),
        ("missing_customer_id", F.col("customer_id").isNotNull()),
        ("missing_product_id", F.col("product_id").isNotNull()),
        ("bad_total_amount", _positive("total_amount")),
        ("bad_quantity", _positive("quantity")),
        ("bad_unit_price", _positive("unit_price")),
    ]


def passes_cleaning() -> Column:
    """True when a raw sale passes every cleaning rule (never NULL)."""
    return reduce(lambda a, b: a & b, [ok for _, ok in cleaning_rules()])


def reject_reason() -> Column:
    """The first rule a row fails, or NULL when it passes them all."""
    expr = None
    for reason, ok in cleaning_rules():
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def quality_metrics(sales: DataFrame) -> DataFrame:
    """One row of data-quality counts over raw sales, before cleaning."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_ids"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("quantity") <= 0).alias("zero_quantities"),
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with all ids present and positive amount, quantity and unit price."""
    return sales.filter(passes_cleaning())


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Rows the cleaning rules reject, unchanged, with the first rule each fails."""
    return (sales.filter(~passes_cleaning())
            .select(*[F.col(c) for c in schemas.SALES_COLUMNS], reject_reason().alias("reject_reason")))


def clean_sales_basic(sales: DataFrame) -> DataFrame:
    """The light filter of the basic ETL: a transaction id and a positive total."""
    return sales.filter(F.col("transaction_id").isNotNull() & (F.col("total_amount") > 0))


def acceptance_counts(sales: DataFrame) -> DataFrame:
    """One row: input and accepted row counts, in a single pass."""
    return sales.agg(F.count(F.lit(1)).alias("input_records"),
                     F.count_if(passes_cleaning()).alias("accepted_records"))


def run_summary(counts: DataFrame, output_records: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """One-row run summary from the acceptance counts and the output and summary row counts.

    Each argument is a one-row DataFrame: ``counts`` from :func:`acceptance_counts`,
    ``output_records`` with column ``output_records``, ``summary_rows`` with ``summary_rows``.
    They are combined as scalar subqueries, so nothing is joined.
    """
    inp = F.col("input_records")
    acc = F.col("accepted_records")
    out = output_records.select("output_records").scalar()
    summ = summary_rows.select("summary_rows").scalar()
    return counts.select(
        inp.cast("long").alias("input_records"),
        acc.cast("long").alias("accepted_records"),
        (inp - acc).cast("long").alias("rejected_records"),
        money.pct2(acc, inp).alias("accepted_pct"),
        money.pct2(inp - acc, inp).alias("rejected_pct"),
        (acc - out).cast("long").alias("duplicates_removed"),
        out.cast("long").alias("output_records"),
        summ.cast("long").alias("summary_rows"),
    )
