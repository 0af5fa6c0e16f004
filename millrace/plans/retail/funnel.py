"""Session aggregates and the view-click-purchase conversion funnel for the shop's clickstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, try_divide, when

from millrace.functions.times import utc_date
from millrace.operators.keyed import null_safe_join
from millrace.plans.retail.interactions import parse_interactions
from millrace.sinks.folder_table import publish
from millrace.workspace import Scratch

STEPS = ("viewed", "clicked", "converted", "purchasing")


def build_sessions(events_df: DataFrame) -> DataFrame:
    """Aggregate materialized events by session, with the first event's date and device and the funnel steps reached.

    A step counts only at or after the previous step; `purchasing` flags any purchase regardless of order.
    Only the earliest qualifying time of each step matters, so sessions are aggregated, never sorted in one task.
    """
    event_time = col("event_time_ltz")

    def get_action_time(action: str) -> Column:
        return when(col("action_type") == action, event_time)

    session_stats_df = events_df.groupBy("session_id").agg(
        utc_date(F.min(event_time)).alias("session_date"),
        min_by("device_type", struct(event_time, "msg_offset")).alias("device_type"),
        count("*").alias("event_count"),
        F.min(get_action_time("view")).alias("first_view"),
        F.max(get_action_time("purchase")).alias("last_purchase"),
    )
    first_views_df = session_stats_df.select("session_id", "first_view")
    clicks_df = null_safe_join(
        events_df.filter(col("action_type") == "click"), first_views_df, ["session_id"]
    )
    first_clicks_df = (
        clicks_df.filter(event_time >= col("first_view"))
        .groupBy("session_id")
        .agg(F.min(event_time).alias("first_click"))
    )
    first_view = col("first_view")
    first_click = col("first_click")
    last_purchase = col("last_purchase")
    step_flags = (
        first_view.isNotNull(),
        first_click.isNotNull(),
        (last_purchase >= first_click).eqNullSafe(True),
        last_purchase.isNotNull(),
    )
    joined_df = session_stats_df.join(
        first_clicks_df, "session_id", "left"
    ).withColumns(dict(zip(STEPS, step_flags)))
    return joined_df.select(
        "session_id", "session_date", "device_type", "event_count", *STEPS
    )


def compute_funnel(sessions_df: DataFrame) -> DataFrame:
    """Compute session counts for each step and the view-to-purchase conversion rate, by date and device."""
    counts_df = sessions_df.groupBy("session_date", "device_type").agg(
        count("*").alias("session_count"),
        F.sum("event_count").alias("event_count"),
        *(count_if(step).alias(f"{step}_sessions") for step in STEPS),
    )
    return counts_df.withColumn(
        "conversion_rate", try_divide("converted_sessions", "viewed_sessions")
    )


def publish_funnel(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `sessions` and `funnel` tables under `output_dir`, using events with a session ID and timestamp."""
    events_df = parse_interactions(
        documents_df, ("session_id", "action_type", "device_type")
    )
    with Scratch(documents_df.sparkSession) as scratch:
        valid_df = scratch.keep(
            events_df.dropna(subset=["session_id", "event_time_ltz"])
        )
        return publish(
            compute_funnel(publish(build_sessions(valid_df), f"{output_dir}/sessions")),
            f"{output_dir}/funnel",
        )
