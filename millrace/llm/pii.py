"""PII detection and redaction by bootstrapping from format-validated entities.

Addresses and numbers that pass format validation act as seeds. The words around each
identifier-like token form context patterns, and patterns and tokens form a bipartite graph.
Confidence is propagated iteratively: a pattern is trusted when its tokens are mostly known entities
of one kind, and a token is accepted when trusted patterns extract it (Agichtein and Gravano,
Snowball, 2000). Only DataFrame expressions are used, and intermediate tables store hashes, not raw PII.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.frames import join_lookup_table
from millrace.llm.spans import mask_spans, matches
from millrace.operators.keyed import null_safe_join, latest_by_key
from millrace.workspace import Scratch, materialize, unique_name

# Matches digit groups, or alphanumeric tokens with optional inner punctuation that contain a digit or an @.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}])(?<![A-Za-z0-9][._%+@/-])"
    r"(?:\+?\(?[0-9](?:[\x20().-]{0,2}+[0-9])++(?![._%+@/-]?[A-Za-z0-9])"
    r"|(?=(?:[A-Za-z]++[._%+/-]?+)*+[0-9@])[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+)"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for entity bootstrapping.

    A pattern's precision is the fraction of its tokens that are known entities of a kind, smoothed by
    adding `doubt` to the denominator. Its confidence rescales that precision so that the kind's base
    rate maps to 0, which gives no weight to an uninformative word such as "the". `generations` caps
    the number of iterations from the seeds to limit semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    generations: int = 3


class EntityFormat(NamedTuple):
    """An entity kind with its required substring (`sign`), regex (`pattern`) and match validator (`check`)."""

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


# Lookbehinds and possessive quantifiers don't affect the matches. They avoid quadratic time and stack overflow on long runs.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    EntityFormat("ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    EntityFormat("card", "", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityFormat(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    search: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`, an array of `(start, priority, end, kind, confidence, generation)` sorted by position.

    Generation 0 contains the seeds: validated matches of `ENTITY_FORMATS`, which may overlap across
    kinds, and any `(value, kind)` rows in `seeds`. Later generations are discovered from context.
    `priority` is the format's index in `ENTITY_FORMATS`, or `len(ENTITY_FORMATS)` for a span that no
    format matched; such a span never overlaps a format match.

    Returns one row per input row, including duplicates and null ids. Other columns are preserved, and
    an existing `spans` column is overwritten. Null or empty text has no spans, and there is no limit
    on text or token length. Duplicate texts add no evidence. Ties between kinds go to the name that
    sorts last. Empty input produces empty output.
    """
    format_spans_col = unique_name("formatted")
    with_formats = docs.withColumn(format_spans_col, _find_format_spans(col("text")))
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    joined, bootstrap_col = join_lookup_table(
        with_formats, _bootstrap_spans(docs, seeds, search), join_keys
    )

    def has_no_overlap(span: Column) -> Column:
        return ~exists(
            format_spans_col,
            lambda other: (other["start"] < span["end"])
            & (span["start"] < other["end"]),
        )

    spans = coalesce(
        concat(format_spans_col, F.filter(col(bootstrap_col)["spans"], has_no_overlap)),
        format_spans_col,
    )
    return joined.withColumn("spans", sort_array(spans)).drop(
        format_spans_col, bootstrap_col
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    search: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a placeholder such as `[EMAIL]`."""
    return find_personal_data(docs, seeds, search).withColumn(
        "text", mask_spans(col("text"), col("spans"))
    )


def _build_span(
    offsets: Column, priority: int, kind: Column, confidence: Column, generation: Column
) -> Column:
    return struct(
        offsets["start"].alias("start"),
        lit(priority).alias("priority"),
        offsets["end"].alias("end"),
        kind.alias("kind"),
        confidence.alias("confidence"),
        generation.alias("generation"),
    )


def _find_format_spans(text: Column) -> Column:
    def find_spans(priority: int, fmt: EntityFormat) -> Column:
        candidates = matches(when(text.contains(fmt.sign), text), fmt.pattern)
        valid = F.filter(candidates, lambda match: fmt.check(match["value"]))
        return transform(
            valid,
            lambda match: _build_span(match, priority, lit(fmt.kind), lit(1.0), lit(0)),
        )

    return concat(
        *(find_spans(priority, fmt) for priority, fmt in enumerate(ENTITY_FORMATS))
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each identifier-like token with its context patterns and the kind of any valid entity it contains."""

    def extract_words(side: str) -> Column:
        return regexp_extract_all(lower(side), lit(r"[\p{L}\p{N}]+"), 0)

    def kind_if_matched(fmt: EntityFormat) -> Column:
        return when(
            exists(regexp_extract_all("value", lit(fmt.pattern), 0), fmt.check),
            fmt.kind,
        )

    hashed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    tokens = hashed_docs.select(
        "doc_id", "text_hash", inline(matches(col("text"), IDENTIFIER_PATTERN))
    )
    tokens = tokens.withColumns(
        {"before": reverse(extract_words("before")), "after": extract_words("after")}
    )
    (left, far_left), (right, far_right) = (
        [get(side, 0), get(side, 1)] for side in ("before", "after")
    )
    space, slot = lit(" "), lit(" _ ")
    templates = (
        (left, slot),
        (far_left, space, left, slot),
        (left, slot, right),
        (slot, right, space, far_right),
    )
    patterns = array_compact(array(*(concat(*template) for template in templates)))
    return tokens.select(
        "doc_id",
        "text_hash",
        struct("start", "end").alias("place"),
        _instance_hash("value"),
        coalesce(*map(kind_if_matched, ENTITY_FORMATS)).alias("format"),
        transform(patterns, lambda pattern: xxhash64(pattern)).alias("patterns"),
    )


def _instance_hash(value: str) -> Column:
    return xxhash64(lower(value)).alias("instance")


def _bootstrap_spans(
    docs: DataFrame, seeds: DataFrame | None, search: BootstrapConfig
) -> DataFrame:
    """Return `(doc_id, text_hash, spans)` for documents with accepted tokens that match no format."""
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(docs))
        known = mentions.select("instance", col("format").alias("kind"))
        if seeds is not None:
            known = known.unionByName(seeds.select(_instance_hash("value"), "kind"))
        known = known.dropna().groupBy("instance").agg(F.max("kind").alias("kind"))
        known = scratch.keep(
            known.withColumns({"confidence": lit(1.0), "generation": lit(0)})
        )

        graph = scratch.keep(_build_pattern_graph(mentions, search))
        num_instances = mentions.select("instance").distinct().count()
        for generation in range(1, search.generations + 1):
            discovered = scratch.keep(
                _extract_new_instances(
                    graph,
                    _select_trusted_patterns(graph, known, num_instances, search),
                    known,
                )
            )
            if discovered.isEmpty():
                break
            known = known.unionByName(
                discovered.withColumn("generation", lit(generation))
            )

        accepted = null_safe_join(
            mentions.filter(col("format").isNull()), known, ["instance"]
        )
        span = _build_span(
            col("place"),
            len(ENTITY_FORMATS),
            col("kind"),
            col("confidence"),
            col("generation"),
        )
        return materialize(
            accepted.groupBy("doc_id", "text_hash").agg(
                collect_set(span).alias("spans")
            )
        )


def _build_pattern_graph(mentions: DataFrame, search: BootstrapConfig) -> DataFrame:
    """Return `(pattern, instance, degree)` edges, pruning patterns too rare to reach `min_confidence`."""
    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    degree = col("degree")
    degrees = edges.groupBy("pattern").agg(count("*").alias("degree"))
    return null_safe_join(
        edges,
        degrees.filter(degree / (degree + search.doubt) >= search.min_confidence),
        ["pattern"],
    )


def _select_trusted_patterns(
    graph: DataFrame, known: DataFrame, num_instances: int, search: BootstrapConfig
) -> DataFrame:
    base_rates = known.groupBy("kind").agg(
        (F.sum("confidence") / (num_instances + search.doubt)).alias("chance")
    )
    precision = F.sum("confidence") / (col("degree") + search.doubt)
    scored = (
        graph.join(known, "instance")
        .groupBy("pattern", "degree", "kind")
        .agg(precision.alias("precision"))
    )
    scored = null_safe_join(
        scored.filter(col("precision") >= search.min_confidence), base_rates, ["kind"]
    )
    confidence = try_divide(col("precision") - col("chance"), 1 - col("chance"))
    return scored.filter(confidence >= search.min_confidence).select(
        "pattern", "kind", confidence.alias("confidence")
    )


def _extract_new_instances(
    graph: DataFrame, patterns: DataFrame, known: DataFrame
) -> DataFrame:
    """Return new tokens matched by trusted patterns, scored by the probability that any match is correct (noisy-OR)."""
    candidates = null_safe_join(graph, patterns, ["pattern"]).join(
        known, "instance", "left_anti"
    )
    by_kind = candidates.groupBy("instance", "kind").agg(
        (1 - product(1 - col("confidence"))).alias("confidence")
    )
    return latest_by_key(by_kind, ["instance"], ["confidence", "kind"])
