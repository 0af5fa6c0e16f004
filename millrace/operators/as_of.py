"""As-of (point-in-time) join of events to versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from millrace.operators.ordering import NearestNonNull, Ordering


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    time_col: str,
    sequence_col: str,
    event_sample: DataFrame | None = None,
) -> DataFrame:
    """Add a `version` struct to each event with the latest version of its key at or before the event time.

    `version` contains the columns of `versions_df` except `join_key`, `time_col` and `sequence_col`, and is
    null if no such version exists. Ties on time are broken by the highest integer `sequence_col`.

    Both inputs are unioned and sorted into one timeline, so the cost scales with the sum of their sizes rather
    than the product. `event_sample` is a cheaper DataFrame resembling `events_df`, used to balance partitions.
    """
    payload = struct(
        *(
            name
            for name in versions_df.columns
            if name not in (join_key, time_col, sequence_col)
        )
    )
    tagged_versions_df = versions_df.select(
        join_key,
        time_col,
        lit(False).alias("_is_event"),
        col(sequence_col).alias("_tie"),
        payload.alias("_version"),
    )

    def union_with_versions(df: DataFrame) -> DataFrame:
        # The hash tiebreaker lets a burst of events with the same timestamp be split across partitions.
        tagged_events_df = df.withColumns(
            {"_is_event": lit(True), "_tie": xxhash64(*events_df.columns)}
        )
        return tagged_events_df.unionByName(
            tagged_versions_df, allowMissingColumns=True
        )

    timeline_df = union_with_versions(events_df)
    sample_df = (
        timeline_df if event_sample is None else union_with_versions(event_sample)
    )
    return (
        Ordering(sample_df, [join_key], [time_col, "_is_event", "_tie"])
        .with_earlier(timeline_df, {"version": NearestNonNull(col("_version"))})
        .filter("_is_event")
        .select(*events_df.columns, "earlier.version")
    )
