"""Sales enrichment: processing metadata, calendar, amount validation, bands, discounts, dedup.

``enrich_sales`` is the full ETL transform. It deduplicates before adding the derived columns so
the one shuffle (on ``transaction_id``) carries only the raw columns and the parsed date; the
derived columns are pure functions of a row and are added after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import dates, money
from saleslake.operators import quality

# Revenue bands of the full ETL on total_amount: below 50 low, below 200 medium, below 500 high.
REVENUE_BANDS = [(50, "low"), (200, "medium"), (500, "high")]
REVENUE_TOP_BAND = "premium"
# Revenue bands of the basic ETL: below 100 low, below 500 medium, else high.
BASIC_REVENUE_BANDS = [(100, "low"), (500, "medium")]
BASIC_REVENUE_TOP_BAND = "high"
# Order-size bands on quantity: 1 single, up to 3 small, up to 5 medium, else bulk.
ORDER_SIZE_BANDS = [(1, "single"), (3, "small"), (5, "medium")]
ORDER_SIZE_TOP_BAND = "bulk"
ORDER_SIZE_ORDER = ["single", "small", "medium", "bulk"]

# Deduplication order after the earliest transaction_date: remaining columns ascending, NULLs
# first, so the kept copy does not depend on partitioning.
DEDUP_TIE_BREAK = ["product_id", "total_amount", "quantity", "unit_price", "payment_method",
                   "customer_id", "region", "year", "month", "day", "date", "timestamp"]


def timestamp_text(now: dt.datetime) -> str:
    """A timestamp as Spark renders it as text: 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    text = now.strftime("%Y-%m-%d %H:%M:%S")
    if now.microsecond:
        text += f".{now.microsecond:06d}".rstrip("0")
    return text


def processing_columns(now: dt.datetime) -> dict[str, Column]:
    """``processing_timestamp`` and ``processing_date`` of this run, both as text."""
    return {"processing_timestamp": F.lit(timestamp_text(now)),
            "processing_date": F.lit(now.strftime("%Y-%m-%d"))}


def calendar_columns(d: Column) -> dict[str, Column]:
    """Weekday name, weekend flag (false for NULL) and month name of date ``d``."""
    return {"day_of_week": dates.day_name(d), "is_weekend": dates.is_weekend(d),
            "month_name": dates.month_name(d)}


def _calculated_cents() -> Column:
    return F.round(F.col("quantity") * F.col("unit_price") * 100).cast("long")


def validation_columns() -> dict[str, Column]:
    """``calculated_total`` (quantity x price, half-up to cents) and ``amount_validation``.

    The charged total is compared with it in whole cents, so one cent off is always a mismatch.
    """
    calc = _calculated_cents()
    return {"calculated_total": money.dollars(calc),
            "amount_validation": F.when(money.cents("total_amount") == calc, F.lit("VALID"))
                                  .otherwise(F.lit("MISMATCH"))}


def band(value: Column, bands: Sequence[tuple[float, str]], top: str, inclusive: bool = False) -> Column:
    """Label ``value`` by ascending upper bounds (exclusive unless ``inclusive``); NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in bands:
        cond = value <= bound if inclusive else value < bound
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def revenue_category() -> Column:
    return band(F.col("total_amount"), REVENUE_BANDS, REVENUE_TOP_BAND)


def order_size() -> Column:
    return band(F.col("quantity"), ORDER_SIZE_BANDS, ORDER_SIZE_TOP_BAND, inclusive=True)


def discount_columns() -> dict[str, Column]:
    """``discount_amount`` (negative for an overcharge) and ``discount_percentage``.

    The percentage is the discount over the calculated total, half-up to two places, and 0
    unless the calculated total is positive.
    """
    calc = _calculated_cents()
    disc = calc - money.cents("total_amount")
    return {"discount_amount": money.dollars(disc),
            "discount_percentage": F.when(calc > 0, money.pct2(disc, calc)).otherwise(F.lit(0.0))}


def add_processing_metadata(df: DataFrame, now: dt.datetime) -> DataFrame:
    return df.withColumns(processing_columns(now))


def add_transaction_date(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_date", dates.parse_business_date("date"))


def add_calendar(df: DataFrame) -> DataFrame:
    """Parsed ``transaction_date`` (if missing) plus weekday, weekend flag and month name."""
    if "transaction_date" not in df.columns:
        df = add_transaction_date(df)
    return df.withColumns(calendar_columns(F.col("transaction_date")))


def validate_amount(df: DataFrame) -> DataFrame:
    return df.withColumns(validation_columns())


def add_revenue_category(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue_category", revenue_category())


def add_order_size(df: DataFrame) -> DataFrame:
    return df.withColumn("order_size", order_size())


def add_discount(df: DataFrame) -> DataFrame:
    return df.withColumns(discount_columns())


def rank_copies(df: DataFrame, keys: Sequence[str] = ("transaction_id",),
                order: Sequence[str] = ("transaction_date", *DEDUP_TIE_BREAK), out: str = "_rn") -> DataFrame:
    """Number the copies of each key by ``order`` (ascending, NULLs first); 1 is the kept one."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order if c in df.columns])
    return df.withColumn(out, F.row_number().over(w))


def dedup_transactions(df: DataFrame, keys: Sequence[str] = ("transaction_id",),
                       order: Sequence[str] = ("transaction_date", *DEDUP_TIE_BREAK)) -> DataFrame:
    """Keep one row per key: the first by ``order`` (ascending, NULLs first).

    ``row_number() == 1`` lets Spark limit each key's rows before and after the shuffle, so even
    a transaction id delivered millions of times is cut down on the map side.
    """
    return rank_copies(df, keys, order).filter(F.col("_rn") == 1).drop("_rn")


def enrich_sales(sales: DataFrame, now: dt.datetime, dedup: bool = True) -> DataFrame:
    """The full sales ETL transform: clean, deduplicate, then add the derived columns.

    Output columns follow :data:`saleslake.schemas.ENRICHED_COLUMNS`. The derived columns are
    produced by one projection after the deduplication.
    """
    df = quality.clean_sales(sales).select(
        *schemas.SALES_COLUMNS, dates.parse_business_date("date").alias("transaction_date"))
    if dedup:
        df = dedup_transactions(df)
    derived = {
        **processing_columns(now),
        "transaction_date": F.col("transaction_date"),
        **calendar_columns(F.col("transaction_date")),
        **validation_columns(),
        "revenue_category": revenue_category(),
        "order_size": order_size(),
        **discount_columns(),
    }
    return df.select(*schemas.SALES_COLUMNS, *[derived[c].alias(c) for c in schemas.ENRICHED_COLUMNS
                                               if c not in schemas.SALES_COLUMNS])


def add_lineage(df: DataFrame, as_of: dt.date, source: str = "raw_sales_parquet") -> DataFrame:
    """Lineage columns of the basic ETL: the date text and the processing date's parts."""
    return df.withColumns({
        "date_str": F.col("date"),
        "processing_year": F.lit(as_of.year).cast("int"),
        "processing_month": F.lit(as_of.month).cast("int"),
        "processing_day": F.lit(as_of.day).cast("int"),
        "processed_date": F.lit(as_of.strftime("%Y-%m-%d")),
        "data_source": F.lit(source),
    })


BASIC_COLUMNS = schemas.SALES_COLUMNS + [
    "date_str", "processing_year", "processing_month", "processing_day", "processed_date",
    "data_source", "revenue_category", "avg_unit_price",
]


def enrich_sales_basic(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The basic ETL transform: light filter, lineage, three revenue bands, average unit price.

    Duplicates are kept; ``avg_unit_price`` is total / quantity, unrounded, NULL for a zero or
    NULL quantity.
    """
    df = add_lineage(quality.clean_sales_basic(sales).select(*schemas.SALES_COLUMNS), as_of)
    df = df.withColumns({
        "revenue_category": band(F.col("total_amount"), BASIC_REVENUE_BANDS, BASIC_REVENUE_TOP_BAND),
        "avg_unit_price": F.try_divide(F.col("total_amount"), F.col("quantity").cast("double")),
    })
    return df.select(*BASIC_COLUMNS)
