"""Test the windowed totals as native streaming aggregations with Spark's built-in watermark."""

from datetime import timedelta

import pyarrow.compute as pc
import pytest

from millrace.plans.payments import sql as payments_sql
from millrace.plans.payments.ledger import account_ledger
from millrace.plans.trading import sql as trading_sql
from millrace.plans.trading.volumes import windowed_revenue
from millrace.sources.feeds import FileFeeds
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    ("name", "totals", "statement"),
    [
        ("payments", account_ledger, payments_sql.ACCOUNT_LEDGER),
        ("trades", windowed_revenue, trading_sql.MINUTE_REVENUE),
    ],
    ids=["ledger", "revenue"],
)
def test_append_mode_emits_exactly_the_closed_windows(
    spark, sample, tmp_path, name, totals, statement
):
    stream_df = totals(
        FileFeeds(sample.path).stream(spark, name).withWatermark("rowtime", "1 hour")
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "windows")).awaitTermination()
    watermark = pc.max(sample.table(name)["rowtime"]).as_py() - timedelta(hours=1)
    closed_windows = sample.sql(
        f"FROM ({statement}) WHERE window_end <= TIMESTAMPTZ '{watermark}'"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "windows")), closed_windows)
