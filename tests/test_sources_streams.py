"""Landing round trips, landed-file conversion and the click stream on rows built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.sources import conversion, landing
from saleslake.plans.stream_jobs import replay_as_files
from saleslake.streaming import clicks


def purchases(spark):
    rows = [("T1", "2024-01-01", None, "C1", "P1", 1, 1.5, 1.5, "US-EAST", "paypal", "2024", "01", "01"),
            ("T1", "2024-01-01", None, "C1", "P1", 1, 1.5, 1.5, "US-EAST", "paypal", "2024", "01", "01"),
            ("T2", None, "2024-01-02T10:00:00", None, 'P, with "comma"', None, None, None, "", None, "2024", "01", "02"),
            (" T3 ", "\\N", '""', "a\nb", '"', None, None, None, " US-EAST ", "null", "2024", "01", "02")]
    return spark.createDataFrame(rows, schemas.PURCHASES)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_landing_round_trip_and_manifest(spark, fmt):
    root = tempfile.mkdtemp(prefix="saleslake-land-")
    df = purchases(spark)
    path = landing.land_batches(df, root, "sales", fmt)
    back = landing.read_landed(spark, path, fmt).select(*schemas.SALES_COLUMNS)
    want = sorted(map(tuple, df.collect()), key=str)
    got = sorted(map(tuple, back.collect()), key=str)
    assert got == want
    man = {(r.day, r.record_count, r.status, r.format) for r in landing.ingestion_manifest(df, "sales", fmt).collect()}
    assert man == {("01", 2, "Success", fmt), ("02", 2, "Success", fmt)}
    with pytest.raises(ValueError):
        landing.land_batches(df, root, "sales", "xml")


def test_conversion_parses_csv_and_json_and_quarantines_broken_files(spark):
    # Made-up landed files for the test: one CSV with a quoted comma, one JSON array without
    # a timestamp field and a text quantity, and one truncated JSON file.
    csv_body = ("transaction_id,date,timestamp,customer_id,product_id,quantity,unit_price,total_amount,region,payment_method\n"
                'TXN000001,2024-01-11,2024-01-11T11:18:00,CUST1,"PROD,1",2,1.5,3.0,US-EAST,paypal\n'
                'TXN000003,2024-01-11,,CUST3,"PROD\nwith a line break",1,2.0,2.0,US-EAST,paypal\n'
                "TXN000002,2024-01-11,,CUST2,PROD2,,2.0,,US-WEST,\n")
    json_body = ('[{"transaction_id": "TXN000001", "date": "2024-02-13", "customer_id": "CUST3", '
                 '"product_id": "PROD3", "quantity": "two", "unit_price": 4.25, "total_amount": 8.5, '
                 '"region": "EU-WEST", "payment_method": "debit_card", "extra": 1}]')
    broken = '[{"transaction_id": "TXN000001", "date": "2024-02-13"'
    files = spark.createDataFrame([(1, "raw/sales/a.csv", "sales", "csv", csv_body),
                                   (2, "raw/sales/b.json", "sales", "json", json_body),
                                   (3, "raw/sales/c.json", "sales", "json", broken)],
                                  "file_id long, path string, source string, format string, body string")
    out = conversion.convert_landed(spark, files, tempfile.mkdtemp(prefix="saleslake-conv-"))
    rows = {(r.source_path, r.transaction_id): r for r in spark.read.parquet(out["sales"]).collect()}
    assert set(rows) == {("raw/sales/a.csv", "TXN000001"), ("raw/sales/a.csv", "TXN000002"),
                         ("raw/sales/a.csv", "TXN000003"), ("raw/sales/b.json", "TXN000001")}
    assert rows[("raw/sales/a.csv", "TXN000003")].product_id == "PROD\nwith a line break"
    a1 = rows[("raw/sales/a.csv", "TXN000001")]
    assert a1.product_id == "PROD,1" and a1.quantity == 2 and a1.timestamp == dt.datetime(2024, 1, 11, 11, 18)
    a2 = rows[("raw/sales/a.csv", "TXN000002")]
    assert a2.quantity is None and a2.total_amount is None and a2.timestamp is None
    b1 = rows[("raw/sales/b.json", "TXN000001")]
    assert b1.quantity is None and b1.unit_price == 4.25 and b1.date == dt.date(2024, 2, 13)
    assert [r.path for r in spark.read.parquet(out["quarantine"]).collect()] == ["raw/sales/c.json"]
    report = {r.path: r for r in conversion.conversion_report(spark, files, tempfile.mkdtemp()).collect()}
    assert report["raw/sales/a.csv"].rows_in == 3 == report["raw/sales/a.csv"].rows_out
    assert report["raw/sales/c.json"].rows_in is None and report["raw/sales/c.json"].rows_out == 0


def test_checkout_stream_equals_batch_and_restart_adds_nothing(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    events = []
    for i in range(60):
        ts = base + dt.timedelta(seconds=3 * i)
        page = ["checkout", "home", "Checkout", "checkout"][i % 4]
        events.append((i, ts + dt.timedelta(seconds=1), f'{{"user_id": "U{i % 3}", "page": "{page}", "ts": "{ts.isoformat()}Z"}}'))
    events.append((60, base + dt.timedelta(minutes=5), '{"user_id": "U1", "page": "checkout"'))
    raw = spark.createDataFrame(events, schemas.CLICKSTREAM)
    root = tempfile.mkdtemp(prefix="saleslake-clicks-")
    replay_as_files(raw, os.path.join(root, "in"), F.col("seq"), 4)
    clicks.closing_event(raw).write.mode("append").parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(schemas.CLICKSTREAM).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    clicks.run_checkout_stream(spark, stream, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = sorted(map(tuple, clicks.final_counts(spark, os.path.join(root, "out")).collect()))
    want = sorted(map(tuple, clicks.checkout_counts(clicks.parse_clicks(raw)).collect()))
    assert got == want
    stream = spark.readStream.schema(schemas.CLICKSTREAM).parquet(os.path.join(root, "in"))
    clicks.run_checkout_stream(spark, stream, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    assert sorted(map(tuple, clicks.final_counts(spark, os.path.join(root, "out")).collect())) == want
    assert spark.read.parquet(os.path.join(root, "out", "quarantine")).count() == 1


def test_convert_to_parquet_round_trip(spark):
    root = tempfile.mkdtemp(prefix="saleslake-k4-")
    os.makedirs(os.path.join(root, "csv"))
    os.makedirs(os.path.join(root, "json"))
    # Made-up product and customer files for the test.
    with open(os.path.join(root, "csv", "p.csv"), "w") as fh:
        fh.write('product_id,name,price,date\nPROD1,"Cable, 2m",4.5,2024-01-02\nPROD2,Lamp,,N/A\n')
    with open(os.path.join(root, "json", "c.json"), "w") as fh:
        fh.write('[{"customer_id": "C1", "signup_date": "2023-05-01"}, {"customer_id": "C2", "signup_date": null}]')
    from saleslake.sources import files
    files.convert_to_parquet(spark, os.path.join(root, "csv"), "csv", os.path.join(root, "out_csv"))
    files.convert_to_parquet(spark, os.path.join(root, "json"), "json", os.path.join(root, "out_json"))
    p = sorted(map(tuple, spark.read.parquet(os.path.join(root, "out_csv")).collect()))
    assert p == [("PROD1", "Cable, 2m", 4.5, dt.date(2024, 1, 2)), ("PROD2", "Lamp", None, None)]
    c = sorted(map(tuple, spark.read.parquet(os.path.join(root, "out_json")).collect()))
    assert c == [("C1", dt.date(2023, 5, 1)), ("C2", None)]
    with pytest.raises(ValueError):
        files.convert_to_parquet(spark, root, "xml", os.path.join(root, "x"))


def test_refresh_rewrites_a_partition_whose_only_copy_stops_winning(spark):
    from saleslake.plans import DEFAULT_AS_OF, DEFAULT_NOW
    from saleslake.operators import enrich, reports
    from saleslake.sources import writers
    from saleslake.streaming import incremental
    root = tempfile.mkdtemp(prefix="saleslake-refresh-")
    # Day 05 holds only T1 dated 2024-01-05; a later load on day 09 brings an earlier-dated copy.
    first = [("T1", "2024-01-05", None, "C1", "P1", 1, 5.0, 5.0, "US-EAST", "paypal", "2024", "01", "05"),
             ("T2", "2024-01-06", None, "C2", "P2", 2, 3.0, 6.0, "US-WEST", "paypal", "2024", "01", "06")]
    second = [("T1", "2024-01-04", None, "C1", "P1", 1, 5.0, 5.0, "US-EAST", "paypal", "2024", "01", "09")]
    os.makedirs(os.path.join(root, "in"))
    spark.createDataFrame(first, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(schemas.PURCHASES).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    incremental.refresh_summary(spark, stream, os.path.join(root, "store"), os.path.join(root, "ckpt"), DEFAULT_NOW, DEFAULT_AS_OF)
    spark.createDataFrame(second, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(schemas.PURCHASES).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    path = incremental.refresh_summary(spark, stream, os.path.join(root, "store"), os.path.join(root, "ckpt"), DEFAULT_NOW, DEFAULT_AS_OF)
    cols = ["year", "month", "day", "region", "total_transactions"]
    got = sorted(map(tuple, incremental.live_summary(writers.read_partitioned_parquet(spark, path)).select(*cols).collect()))
    everything = spark.createDataFrame(first + second, schemas.PURCHASES)
    want = sorted(map(tuple, reports.daily_summary(enrich.enrich_sales(everything, DEFAULT_NOW), DEFAULT_AS_OF).select(*cols).collect()))
    assert want == [("2024", "01", "06", "US-WEST", 1), ("2024", "01", "09", "US-EAST", 1)]
    assert got == want


def test_ingestion_metrics_stream_equals_batch(spark, sf_small):
    from saleslake.plans.stream_jobs import replay_as_files
    from saleslake.sources import lake
    from saleslake.streaming import ingestion
    runs = lake.read_table(spark, sf_small, "ingest_runs")
    root = tempfile.mkdtemp(prefix="saleslake-runs-")
    replay_as_files(runs, os.path.join(root, "in"), F.unix_micros("started_at"), 3)
    stream = spark.readStream.schema(schemas.INGEST_RUNS).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    out = ingestion.run_metrics_stream(stream, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    cols = ["window_start", "window_end", "runs", "records_ingested", "errors", "avg_duration_ms", "error_rate", "alert"]
    got = sorted(map(tuple, ingestion.latest_metrics(spark, out).select(*cols).collect()))
    want = sorted(map(tuple, ingestion.ingestion_metrics(runs).select(*cols).collect()))
    assert got == want and len(want) > 0


def test_checkout_stream_late_event_bounds(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)

    def event(seq, ts, received):
        return (seq, received, f'{{"user_id": "U1", "page": "checkout", "ts": "{ts.isoformat()}Z"}}')
    on_time = [event(i, base + dt.timedelta(seconds=10 * i), base + dt.timedelta(seconds=10 * i + 1)) for i in range(30)]
    # A checkout arriving five minutes after its event time, once the watermark has passed it.
    late = [event(100, base + dt.timedelta(seconds=5), base + dt.timedelta(minutes=10))]
    root = tempfile.mkdtemp(prefix="saleslake-late-")
    spark.createDataFrame(on_time, schemas.CLICKSTREAM).coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(schemas.CLICKSTREAM).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    clicks.run_checkout_stream(spark, stream, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    unfinished = clicks.final_counts(spark, os.path.join(root, "out")).agg(F.max("window_end")).first()[0]
    assert unfinished <= base + dt.timedelta(seconds=290 - 60)  # only windows behind the watermark are written
    spark.createDataFrame(late, schemas.CLICKSTREAM).coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    clicks.closing_event(spark.createDataFrame(on_time, schemas.CLICKSTREAM)).write.mode("append").parquet(os.path.join(root, "in"))
    stream = spark.readStream.schema(schemas.CLICKSTREAM).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "in"))
    clicks.run_checkout_stream(spark, stream, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = {(r.window_start, r.user_id): r.checkout_count for r in clicks.final_counts(spark, os.path.join(root, "out")).collect()}
    every = spark.createDataFrame(on_time + late, schemas.CLICKSTREAM)
    full = {(r.window_start, r.user_id): r.checkout_count
            for r in clicks.checkout_counts(clicks.parse_clicks(every)).collect()}
    punctual = {(r.window_start, r.user_id): r.checkout_count
                for r in clicks.checkout_counts(clicks.parse_clicks(spark.createDataFrame(on_time, schemas.CLICKSTREAM))).collect()}
    assert set(got) == set(full)
    assert all(punctual.get(k, 0) <= got[k] <= full[k] for k in full)
    assert got[(base, "U1")] == 1  # the late event fell behind the watermark and was dropped


def test_landed_csv_quoting_and_many_columns(spark):
    # Made-up landed files for the test.
    wide = ",".join(f"c{i}" for i in range(40)) + "\n" + ",".join(str(i) for i in range(40)) + "\n"
    bodies = {"quotes": 'id,"the ""name""",size\r\n1,"12"" vinyl, red", L \r\n2,"the ""big"" one",\r\n', "wide": wide,
              "short": "a,b\n1\n", "open": 'a,b\n1,"2\n', "header": "a,b\n", "empty": ""}
    files = spark.createDataFrame([(n, "csv", b) for n, b in bodies.items()], "path string, format string, body string")
    found = {r.path: r.records for r in conversion.parse_records(files).collect()}
    assert found["quotes"] == [{"id": "1", 'the "name"': '12" vinyl, red', "size": " L "}, {"id": "2", 'the "name"': 'the "big" one', "size": None}]
    assert found["wide"] == [{f"c{i}": str(i) for i in range(40)}]
    assert found["short"] is None and found["open"] is None and found["header"] == [] and found["empty"] is None


def test_replay_keeps_rows_without_a_key_and_their_order(spark):
    rows = spark.createDataFrame([(i, i if i % 5 else None) for i in range(40)], "id long, k long")
    root, arrived = tempfile.mkdtemp(prefix="saleslake-replay-"), []
    replay_as_files(rows, os.path.join(root, "in"), F.col("k"), 4,
                    lambda: arrived.append({r.id for r in spark.read.parquet(os.path.join(root, "in")).collect()}))
    assert len(arrived) == 4 and arrived[-1] == set(range(40)) and {0, 5, 10, 35} <= arrived[0]
    assert all(max(a - {0, 5, 10, 15, 20, 25, 30, 35}) < min(b - a) for a, b in zip(arrived, arrived[1:]))


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_landed_text_is_compressed(spark, fmt):
    path = landing.land_batches(purchases(spark), tempfile.mkdtemp(prefix="saleslake-land-"), "sales", fmt)
    names = [name for _, _, files in os.walk(path) for name in files if name.startswith("part-")]
    assert names and all(name.endswith(f".{fmt}.gz") for name in names)


def test_replayed_rows_are_written_without_a_shuffle(spark, monkeypatch):
    rows, hints = spark.range(100), []
    monkeypatch.setattr(type(rows), "hint", lambda df, name, *_: hints.append(name) or df)
    folder = replay_as_files(rows, os.path.join(tempfile.mkdtemp(prefix="saleslake-replay-"), "in"), F.col("id"), 3)
    assert not hints and sorted(r.id for r in spark.read.parquet(folder).collect()) == list(range(100))
