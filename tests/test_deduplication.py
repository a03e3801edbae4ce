"""Sales deduplicated from a stream: order of arrival, cuts and stops must not matter."""

import os

import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.plans import stream_sql
from saleslake.session import scratch_dir
from saleslake.sources import lake
from saleslake.streaming import deduplication
from tests.oracle import assert_same


@pytest.mark.parametrize("folder,loads,stop_in", [("sf0.001", 5, 3), ("odd", 7, 1)])
def test_any_order_of_arrival_gives_the_same_table(spark, monkeypatch, folder, loads, stop_in):
    data_dir, root = os.path.join(os.environ["TEST_DATA_DIR"], folder), scratch_dir(spark, "test-deduplicated")
    raw = lake.read_table(spark, data_dir, "purchases")
    # Copies of one transaction arrive in different loads, the best one often late.
    load = F.pmod(F.hash(*raw.columns), F.lit(loads))
    for i in range(loads):
        raw.where(load == i).coalesce(1).write.mode("append").parquet(f"{root}/incoming")

        def run():
            stream = spark.readStream.schema(schemas.PURCHASES).parquet(f"{root}/incoming")
            deduplication.run_deduplication(spark, stream, f"{root}/sales", f"{root}/checkpoint")

        if i == stop_in:  # a load that writes its part and fails before it is recorded as done
            with monkeypatch.context() as patch:
                patch.setattr(deduplication, "best_copies", lambda rows, best=deduplication.best_copies: _Failing(best(rows)))
                with pytest.raises(Exception):
                    run()
        run()
    columns = ["transaction_id", "transaction_date", "customer_id", "product_id", "total_amount", "region", "copies"]
    assert_same(deduplication.stored_sales(spark, f"{root}/sales").select(*columns), stream_sql.DEDUPLICATE_SALES_STREAM_SQL, data_dir)


class _Failing:
    """A table whose writer fails once everything is written."""

    def __init__(self, rows):
        self.rows = rows

    @property
    def write(self):
        return self

    def mode(self, name):
        return self

    def parquet(self, path):
        self.rows.write.mode("overwrite").parquet(path)
        raise RuntimeError("stopped")


def test_few_parts_hold_any_number_of_loads():
    for load in range(1, 200):
        parts = deduplication.parts_after(load)
        assert [first for first, _ in parts] == [1, *(last + 1 for _, last in parts[:-1])] and parts[-1][1] == load
        assert len(parts) <= load.bit_length()


def test_nothing_has_arrived(spark):
    assert deduplication.stored_sales(spark, scratch_dir(spark, "test-empty")).count() == 0
