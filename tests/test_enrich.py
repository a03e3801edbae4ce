"""Edge cases of cleaning, enrichment and deduplication on rows built here."""

import datetime as dt

from saleslake import schemas
from saleslake.functions import money
from saleslake.operators import enrich, quality

NOW = dt.datetime(2026, 1, 1, 2, 0, 0)


def sale(txn, date, qty=1, price=10.0, total=10.0, cust="CUST1", prod="PROD1", region="US-EAST",
         pay="paypal", ymd=("2025", "01", "01"), ts=None):
    return (txn, date, ts, cust, prod, qty, price, total, region, pay, *ymd)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PURCHASES)


def test_half_up_division_is_signed_and_guarded(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-1, 2), (1, 0), (3, 4)], "n long, d long")
    got = [r[0] for r in df.select(money.half_up_div("n", "d")).collect()]
    assert got == [3, -3, 2, -1, None, 1]


def test_dates_parse_only_iso_days(spark):
    rows = [sale(f"T{i}", d) for i, d in enumerate(
        ["2024-11-15", "2024-11-16 00:00:00", "2024-11-17T10:00:00", "2024/05/01", "N/A", "",
         "0000-00-00", "2024-02-29", "2023-02-29", None])]
    out = enrich.enrich_sales(frame(spark, rows), NOW).orderBy("transaction_id").collect()
    by_id = {r.transaction_id: r for r in out}
    assert by_id["T0"].day_of_week == "Friday" and by_id["T0"].is_weekend is False
    assert by_id["T1"].day_of_week == "Saturday" and by_id["T1"].is_weekend is True
    assert by_id["T2"].transaction_date == dt.date(2024, 11, 17) and by_id["T2"].month_name == "November"
    for t in ("T3", "T4", "T5", "T6", "T8", "T9"):
        assert by_id[t].transaction_date is None and by_id[t].is_weekend is False
    assert by_id["T7"].transaction_date == dt.date(2024, 2, 29)


def test_bands_at_their_bounds(spark):
    totals = [49.99, 50.0, 199.99, 200.0, 499.99, 500.0]
    rows = [sale(f"A{i}", "2024-01-01", total=t, price=t) for i, t in enumerate(totals)]
    rows += [sale(f"Q{q}", "2024-01-01", qty=q, price=1.0, total=float(q)) for q in range(1, 7)]
    out = {r.transaction_id: r for r in enrich.enrich_sales(frame(spark, rows), NOW).collect()}
    assert [out[f"A{i}"].revenue_category for i in range(6)] == ["low", "medium", "medium", "high", "high", "premium"]
    assert [out[f"Q{q}"].order_size for q in range(1, 7)] == ["single", "small", "small", "medium", "medium", "bulk"]


def test_one_cent_off_is_always_a_mismatch(spark):
    rows = [sale("V", "2024-01-01", qty=1, price=1.0, total=1.0),
            sale("M1", "2024-01-01", qty=1, price=1.0, total=1.01),
            sale("M10", "2024-01-01", qty=1, price=10.0, total=10.01),
            sale("D", "2024-01-01", qty=3, price=19.99, total=50.97)]
    out = {r.transaction_id: r for r in enrich.enrich_sales(frame(spark, rows), NOW).collect()}
    assert out["V"].amount_validation == "VALID"
    assert out["M1"].amount_validation == "MISMATCH" and out["M1"].discount_amount == -0.01
    assert out["M10"].amount_validation == "MISMATCH"
    assert out["D"].calculated_total == 59.97 and out["D"].discount_amount == 9.0
    assert out["D"].discount_percentage == 15.01


def test_cleaning_rules_partition_the_input(spark):
    rows = [sale(None, "2024-01-01"), sale("C", "2024-01-01", cust=None), sale("P", "2024-01-01", prod=None),
            sale("T0", "2024-01-01", total=0.0), sale("TN", "2024-01-01", total=None),
            sale("Q", "2024-01-01", qty=-1), sale("U", "2024-01-01", price=None), sale("OK", "2024-01-01")]
    df = frame(spark, rows)
    rejected = {(r.transaction_id, r.reject_reason) for r in quality.rejected_sales(df).collect()}
    assert rejected == {(None, "missing_transaction_id"), ("C", "missing_customer_id"),
                        ("P", "missing_product_id"), ("T0", "bad_total_amount"), ("TN", "bad_total_amount"),
                        ("Q", "bad_quantity"), ("U", "bad_unit_price")}
    assert quality.clean_sales(df).count() + len(rejected) == df.count()
    m = quality.quality_metrics(df).first()
    assert (m.total_records, m.null_transaction_ids, m.null_amounts, m.zero_quantities) == (8, 1, 1, 1)


def test_dedup_keeps_earliest_date_nulls_first_and_is_stable(spark):
    rows = [sale("X", "2024-01-05", ymd=("2024", "01", "06")),
            sale("X", "2024-01-03", ymd=("2024", "01", "07")),
            sale("Y", "junk", prod="PROD9"), sale("Y", "2024-01-01", prod="PROD1"),
            sale("Z", "2024-01-02", prod="PROD2"), sale("Z", "2024-01-02", prod="PROD1"),
            sale("W", "2024-01-01", total=0.0), sale("W", "2024-01-09")]
    df = frame(spark, rows)
    out = {r.transaction_id: r for r in enrich.enrich_sales(df, NOW).collect()}
    assert out["X"].day == "07"
    assert out["Y"].transaction_date is None
    assert out["Z"].product_id == "PROD1"
    assert out["W"].transaction_date == dt.date(2024, 1, 9)
    once = enrich.enrich_sales(df, NOW).select(*schemas.SALES_COLUMNS)
    twice = enrich.enrich_sales(once.unionByName(df.repartition(3)), NOW).select(*schemas.SALES_COLUMNS)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_empty_input_gives_one_row_of_zeros(spark):
    m = quality.quality_metrics(frame(spark, [])).first()
    assert tuple(m) == (0, 0, 0, 0, 0)
    assert enrich.enrich_sales(frame(spark, []), NOW).columns == schemas.ENRICHED_COLUMNS


def test_weekday_helpers_keep_null(spark):
    from saleslake.functions import dates
    df = spark.createDataFrame([(None,), (dt.date(2024, 11, 16),)], "d date")
    got = df.select(dates.day_name("d").alias("n"), dates.month_name("d").alias("m"),
                    dates.weekday_from_rank(dates.weekday_alpha_rank(dates.day_name("d"))).alias("r")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), ("Saturday", "November", "Saturday")]
