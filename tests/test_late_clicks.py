"""The late-click policy must not depend on where the stream is cut, or whether it was stopped."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.plans import stream_sql
from saleslake.session import scratch_dir
from saleslake.sources import lake
from saleslake.streaming import clicks, late_clicks
from tests.oracle import assert_same


def counts(spark, data_dir, cuts, stop_in=None):
    """Feed the clicks in arrival order, cut before every arrival number in ``cuts``."""
    root, raw = scratch_dir(spark, "test-late"), lake.read_table(spark, data_dir, "clickstream")
    number = F.row_number().over(Window.orderBy("received_at", "seq"))
    ordered = raw.withColumn("n", number)
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 10**9])):
        ordered.where(F.col("n").between(low, high - 1)).drop("n").write.mode("append").parquet(f"{root}/incoming")
        stream = spark.readStream.schema(schemas.CLICKSTREAM).parquet(f"{root}/incoming")
        if i == stop_in:  # a run that fails after it has written its counts
            monkey, late_clicks.next_progress = late_clicks.next_progress, None
            with pytest.raises(Exception):
                late_clicks.run_late_policy(spark, stream, f"{root}/out", f"{root}/checkpoint")
            late_clicks.next_progress = monkey
        late_clicks.run_late_policy(spark, stream, f"{root}/out", f"{root}/checkpoint")
    return root, late_clicks.final_counts(spark, f"{root}/out")


@pytest.mark.parametrize("folder,cuts,stop_in", [("sf0.01", [], None), ("sf0.01", [2000, 2001, 5000], 2), ("odd", [40, 90], 1)])
def test_cuts_and_stops_change_nothing(spark, folder, cuts, stop_in):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    root, found = counts(spark, data_dir, cuts, stop_in)
    assert_same(found, stream_sql.LATE_CLICK_POLICY_SQL, data_dir)
    events = clicks.parse_clicks(lake.read_table(spark, data_dir, "clickstream"))
    total = found.agg(F.sum(F.col("checkout_count") + F.col("late_count")), F.sum("late_count")).first()
    assert total[0] == events.where("_valid and page = 'checkout'").count()
    assert total[1] == spark.read.parquet(f"{root}/out/late").count() and (total[1] > 0 or folder == "odd")
    assert spark.read.parquet(f"{root}/out/quarantine").count() == events.where("not _valid").count()


def test_equal_arrivals_in_two_batches_do_not_judge_each_other(spark):
    # Made-up clicks for the test: the second and third arrive at the same moment.
    rows = [(1, "2025-01-01 00:00:00", "home", 0), (2, "2025-01-01 00:10:00", "home", 600), (3, "2025-01-01 00:10:00", "checkout", 1), (4, "2025-01-01 00:10:01", "checkout", 1)]
    payload = '{{"user_id": "u", "page": "{}", "ts": "2025-01-01T00:{:02d}:{:02d}Z"}}'
    raw = spark.createDataFrame([(n, at, payload.format(page, s // 60, s % 60)) for n, at, page, s in rows], "seq long, received_at string, payload string")
    events = clicks.parse_clicks(raw.withColumn("received_at", F.col("received_at").cast("timestamp")))
    progress = tuple(late_clicks.next_progress(events.where("seq <= 2"), (None, None, None)).first())
    later = {r.seq: r.late for r in late_clicks.judged_checkouts(events.where("seq > 2"), progress).collect()}
    assert later == {r.seq: r.late for r in late_clicks.judged_checkouts(events).collect()} == {3: False, 4: True}
