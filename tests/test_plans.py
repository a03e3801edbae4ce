"""Plan checks: partition pruning reaches the scan and no query evaluates Python per row."""

import datetime as dt
import io
import os
import tempfile
from contextlib import redirect_stdout

from saleslake import schemas
from saleslake.operators import reports
from saleslake.plans import DEFAULT_AS_OF, customers, modeling, sales
from saleslake.sources import files, lake, writers


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ingestion_day_filter_prunes_partitions(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="saleslake-plan-"), "tx")
    writers.write_partitioned(sales.enriched(spark, sf_small), path, schemas.PARTITION_COLUMNS)
    table = writers.read_partitioned_parquet(spark, path, sales.enriched_schema())
    text = plan_text(reports.filter_partition(table, "2025", "03"))
    scan = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "year" in scan[0] and "2025" in scan[0] and "03" in scan[0]


def test_date_range_prunes_partitions(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="saleslake-plan-"), "raw")
    writers.write_partitioned(lake.read_table(spark, sf_small, "purchases"), path, schemas.PARTITION_COLUMNS)
    text = plan_text(files.read_date_range(spark, path, dt.date(2025, 2, 25), dt.date(2025, 3, 5),
                                           schema=schemas.PURCHASES))
    scan = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "year" in scan[0] and "month" in scan[0]


def summary_rows(spark, folder):
    """The daily summary as it is computed, before it is stored."""
    return reports.daily_summary(sales.enriched(spark, folder), DEFAULT_AS_OF)


def test_reports_push_filters_and_stay_in_the_jvm(spark, sf_small):
    for job in (sales.revenue_by_region_payment, summary_rows, customers.rolling_revenue_30d,
                customers.customer_region_features, modeling.clv_target, modeling.customer_numeric_summary):
        text = plan_text(job(spark, sf_small))
        assert "PushedFilters: [IsNotNull(transaction_id)" in text
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (job.__name__, node)
