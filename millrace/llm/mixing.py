"""Weighted sampling of sources into a target mix, without sorting documents.

Every document gets a deterministic sampling hash (`draw`). Each source is repeated for as many full
epochs as fit its target, and documents whose hash is below a threshold get one extra copy. The threshold
comes from a word count histogram over the hash's leading bits; only the bucket that exhausts the budget
is refined, using the next bits. A larger budget therefore selects a superset of a smaller one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.frames import broadcast_if_small, join_lookup_table
from millrace.operators.keyed import null_safe_join
from millrace.workspace import Scratch, materialize, unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and word budget for a mix.

    `weights` maps sources to weights; unlisted sources have weight zero. It may instead be a
    sequence that is assigned round-robin to the sources in code point order, nulls last. The total
    target is `budget` times the corpus word count. Each source is capped at `max_epochs` times its own
    word count, and the excess is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(doc_id, source, size, source_size, target, copies)` for each `(doc_id, text, source, ...)` row.

    Sizes are untruncated word counts, or zero for null text. Each source's word count, including copies,
    is within half a document of its target. Null is treated as its own source, and sources with no words
    or zero weight get no copies. Rows with the same id and text hash equally, so they get the same number
    of copies. Other columns are ignored. Empty input yields no rows.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs, config))
    joined, plan_col = join_lookup_table(
        doc_sizes, _build_sampling_plan(doc_sizes, config), {"source": col("source")}
    )
    copies = _copy_count(col(plan_col), col("draw")).alias("copies")
    return joined.select(
        "doc_id",
        "source",
        "size",
        f"{plan_col}.source_size",
        f"{plan_col}.target",
        copies,
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `allocate_copies`, preserving all columns."""
    with Scratch(docs.sparkSession) as scratch:
        sampling_plan = _build_sampling_plan(
            scratch.keep(_compute_doc_sizes(docs, config)), config
        )
    joined, plan_col = join_lookup_table(docs, sampling_plan, {"source": col("source")})
    copy_col = unique_name("copy")
    repeats = explode(
        array_repeat(lit(0), _copy_count(col(plan_col), _sampling_hash(config)))
    )
    return joined.select("*", repeats.alias(copy_col)).drop(plan_col, copy_col)


def _sampling_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_hash(config).alias("draw"),
    )


def _copy_count(plan: Column, doc_hash: Column) -> Column:
    return (plan["epochs"] + when(doc_hash < plan["threshold"], 1).otherwise(0)).cast(
        "int"
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(source, source_size, target, epochs, threshold)`. The threshold is null if full epochs meet the target."""
    with Scratch(doc_sizes.sparkSession) as scratch:
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = scratch.keep(
            _compute_source_targets(doc_sizes, config).withColumn("epochs", epochs)
        )
        remaining = col("target") - col("epochs") * col("source_size")
        unresolved = targets.select(
            "source", lit(0).alias("bucket"), remaining.alias("remaining")
        )
        unresolved = unresolved.filter(col("remaining") > 0)
        resolved = []
        for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            boundaries = scratch.keep(_refine_thresholds(doc_sizes, unresolved, shift))
            resolved.append(
                boundaries.select("source", "threshold").filter(
                    col("threshold").isNotNull()
                )
            )
            unresolved = boundaries.filter(col("threshold").isNull())
            if unresolved.isEmpty():
                break
        return materialize(
            null_safe_join(
                targets, reduce(DataFrame.union, resolved), ["source"], "left"
            )
        )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap. The unpartitioned windows see one row per source.

    This is water-filling: sources reach their caps in order of cap / weight. Treating each prefix of that order
    as capped gives a candidate level (words per unit weight) for the rest, and the maximum is the correct one.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _source_weight(config.weights))
    cap = (col("source_size") * config.max_epochs).cast("double")
    cap_window = Window.orderBy(try_divide(cap, "weight"), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum(when(col("weight") > 0, cap)).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = config.budget * F.sum("source_size").over(full_window) - coalesce(
        capped_words, lit(0)
    )
    level = try_divide(
        remaining,
        F.sum("weight").over(cap_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    target = least(
        cap, coalesce(F.max("level").over(full_window), lit(0)) * col("weight")
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _refine_thresholds(
    doc_sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket and find the sub-bucket that exhausts its remaining budget.

    A sub-bucket with one distinct hash resolves the threshold: it is included if that is closer to the target.
    """
    doc_hash = col("draw")
    words = col("words")
    remaining = col("remaining")
    joined = null_safe_join(
        doc_sizes.filter(col("size") > 0), broadcast_if_small(unresolved), ["source"]
    )
    histogram = (
        joined.filter(shiftright(doc_hash, shift + BUCKET_BITS) == col("bucket"))
        .groupBy("source", "remaining", shiftright(doc_hash, shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min(doc_hash).alias("lowest"),
            F.max(doc_hash).alias("highest"),
        )
    )
    words_before = (
        F.sum(words).over(Window.partitionBy("source").orderBy("bucket")) - words
    )
    boundary = histogram.withColumn("remaining", remaining - words_before).filter(
        (remaining >= 0) & (remaining < words)
    )
    threshold = when(
        col("lowest") == col("highest"),
        col("lowest") + (2 * remaining >= words).cast("int"),
    )
    return boundary.select(
        "source", "bucket", "remaining", threshold.alias("threshold")
    )
