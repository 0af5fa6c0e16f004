"""Set similarity join that uses prefix filtering to avoid comparing all sets that share a frequent element."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit

from millrace.operators.keyed import null_safe_join
from millrace.operators.ordering import Ordering, Sum
from millrace.operators.tiled_join import TILE_SIDE, tiled_join
from millrace.workspace import materialize


def find_similar_sets(
    members_df: DataFrame,
    threshold: float,
    min_size: int = 1,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the pairs of sets whose Jaccard similarity is at least `threshold`.

    `members_df` holds distinct `(source, via)` rows, each a set ID and one element, and is read multiple
    times. Returns `(source, target, common, similarity)` with `source < target`.

    Each set's elements are sorted by ascending frequency. The rarest element shared by two similar
    sets must be followed, in both, by enough elements to meet the threshold, so a set's most frequent
    elements are skipped in candidate generation (Bayardo et al., Scaling Up All Pairs Similarity Search,
    2007). Candidates are then verified exactly, so there are no false negatives or false positives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def meets_threshold(intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * threshold_ratio.denominator
            >= union_size * threshold_ratio.numerator
        )

    size = col("size")
    other_size = col("other_size")
    sizes_df = (
        members_df.groupBy("source")
        .agg(count("*").alias("size"))
        .filter(size >= min_size)
    )
    frequencies_df = members_df.groupBy("via").agg(count("*").alias("frequency"))
    elements_df = materialize(
        null_safe_join(
            null_safe_join(members_df, frequencies_df, ["via"]), sizes_df, ["source"]
        )
    )
    prefixes_df = materialize(
        Ordering(elements_df, ["source"], ["frequency", "via"])
        .with_earlier(elements_df, {"rarer": Sum(lit(1))})
        .withColumn("rest", size - col("earlier.rarer"))
        .filter(meets_threshold(col("rest"), size) & (col("frequency") > 1))
        .select("source", "via", "size", "rest")
    )
    target_prefixes_df = prefixes_df.toDF("target", "via", "other_size", "other_rest")
    max_overlap = least("rest", "other_rest")
    candidates_df = (
        tiled_join(prefixes_df, target_prefixes_df, "via", tile_side)
        .filter(
            (col("source") < col("target"))
            & meets_threshold(max_overlap, size + other_size - max_overlap)
        )
        .select("source", "target", (size + other_size).alias("sizes"))
        .distinct()
    )
    intersection_size = col("common")
    union_size = col("sizes") - col("common")
    return (
        candidates_df.join(elements_df.select("source", "via"), "source")
        .join(
            elements_df.select(col("source").alias("target"), "via"), ["target", "via"]
        )
        .groupBy("source", "target", "sizes")
        .agg(count("*").alias("common"))
        .filter(meets_threshold(intersection_size, union_size))
        .select(
            "source",
            "target",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )
