"""Rule-based quality filtering at the document and host level.

1. Compute text metrics for each document and evaluate the rules.
2. Count each rule's failures per host.
3. For each rule, fit a beta prior to the host failure rates by the method of moments
   (Kleinman, 1973). Shrink each host's rate towards it, more strongly for hosts with few documents.
4. Reject hosts whose smoothed rate is too high, dropping even their documents that pass the rules.

Only counts are shuffled, and only their aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from millrace.llm.frames import broadcast_if_small
from millrace.llm.text_measures import compute_text_metrics
from millrace.workspace import materialize, unique_name

ANY_RULE = "any_rule"
# A host is a heavy hitter if it has over 1 / MAX_HEAVY_HOSTS of the documents, which bounds the number of such hosts.
MAX_HEAVY_HOSTS = 50_000
# Keep the prior at least as strong as a uniform prior, so that no host's rate is based on a single page alone.
MIN_PRIOR_DOCUMENTS = 2.0
PRIOR_PASSES, ROUNDING = 2, 1e-12


@dataclass(frozen=True)
class QualityRule:
    """A named document quality check.

    `fails` is a predicate on the struct from `compute_text_metrics`. A host is rejected if its
    smoothed failure rate exceeds `max_host_rate`.
    """

    name: str
    fails: Callable[[Column], Column]
    max_host_rate: float = 0.5


# Length, symbol and repeated-line thresholds follow Rae et al., 2021. Short pages are a weaker signal of host quality.
TOO_SHORT = QualityRule(
    "too_short", lambda metrics: metrics["n_words"] < 50, max_host_rate=0.8
)
REPETITIVE = QualityRule(
    "repetitive",
    lambda metrics: 100 * metrics["n_repeat_words"] > 50 * metrics["n_words"],
)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols", lambda metrics: 100 * metrics["n_symbols"] > 10 * metrics["n_words"]
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 100 * metrics["n_dup_lines"] > 30 * metrics["n_lines"],
    ),
    QualityRule(
        "word_length",
        lambda metrics: ~metrics["word_chars"].between(
            3 * metrics["n_words"], 10 * metrics["n_words"]
        ),
    ),
)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, defined by its `mean` and its strength as a pseudo-count of `documents`."""

    mean: float
    documents: float

    def moments(self, failures: Column, documents: Column) -> Column:
        """Return the sums over all hosts that `from_moments` expects.

        Each host is weighted by its observed rate's share of the posterior mean under this prior.
        That weight is at most 1, so the largest host cannot dominate the fit.
        """
        rate = failures / documents
        weight = documents / (documents + self.documents)
        noise = weight / documents
        terms = (
            documents,
            weight,
            weight**2,
            weight * rate,
            weight * rate**2,
            noise,
            weight * noise,
        )
        return array(*(coalesce(F.sum(term), lit(0)).cast("double") for term in terms))

    @classmethod
    def from_moments(cls, sums: Sequence[float]) -> BetaPrior:
        """Fit a prior by the method of moments. Greater overdispersion of host rates gives a weaker prior.

        With no overdispersion, or too little data to estimate it, the prior's strength is the corpus size.
        """
        (
            documents,
            weight_sum,
            weight_sq_sum,
            rate_sum,
            rate_sq_sum,
            noise_sum,
            weighted_noise_sum,
        ) = sums
        max_strength = max(documents, MIN_PRIOR_DOCUMENTS)
        if not documents:
            return cls(0.0, max_strength)
        mean = rate_sum / weight_sum
        sampling_noise = noise_sum - weighted_noise_sum / weight_sum
        excess = rate_sq_sum - weight_sum * mean**2 - mean * (1 - mean) * sampling_noise
        max_excess = (
            mean
            * (1 - mean)
            * (weight_sum - weight_sq_sum / weight_sum - sampling_noise)
        )
        strength = (
            max_excess / excess - 1
            if min(excess, max_excess) > ROUNDING * weight_sum
            else max_strength
        )
        return cls(mean, min(max(strength, MIN_PRIOR_DOCUMENTS), max_strength))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.documents) / (documents + self.documents)


@dataclass(frozen=True)
class HostQualityFilter:
    """A filter that keeps documents that pass every rule and whose host is not rejected.

    A host is rejected if its smoothed failure rate for a rule exceeds that rule's `max_host_rate`, or
    its smoothed rate of failing any rule exceeds `max_failing_rate`. A count or rate equal to its
    threshold passes. `host` is the column identifying the host, such as `source` or
    `extract_domain("url")`, and hosts are matched exactly.

    Text is never truncated. Null text is treated as empty and fails as too short. Rows with a null
    host are evaluated on their text alone and do not affect the priors. Duplicate rows are each
    counted, ids are only passed through, other columns are ignored, and empty input produces empty output.

    `earlier` is the output of `hosts` for previous crawls under the same rules. Its counts are merged
    in, so an incremental run evaluates a new crawl as a full run would, without rereading old text.
    """

    rules: Sequence[QualityRule] = STANDARD_RULES
    max_failing_rate: float = 0.8

    def __post_init__(self) -> None:
        if not self.rules or len(self._limits()) <= len(self.rules):
            raise ValueError(
                f"give at least one rule, with names that differ from each other and from {ANY_RULE}"
            )

    def judge(
        self,
        docs: DataFrame,
        host: Column | str = "source",
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Return `(doc_id, host, metrics..., failed_rules, host_rate, host_rejected_for, kept)` for each row.

        `host_rate` is the host's smoothed rate of failing any rule. The text is scanned once.
        """
        with_metrics = materialize(self._measured(docs, host))
        joined, verdict_col = _join_host_verdicts(
            with_metrics, col("host"), self._verdicts(with_metrics, earlier)
        )
        return joined.select(
            "doc_id",
            "host",
            "measures.*",
            "failed_rules",
            col(verdict_col)["rates"][ANY_RULE].alias("host_rate"),
            col(verdict_col)["rejected_for"].alias("host_rejected_for"),
            (
                (size("failed_rules") == 0)
                & ~col(verdict_col)["rejected"].eqNullSafe(True)
            ).alias("kept"),
        )

    def hosts(
        self,
        docs: DataFrame,
        host: Column | str = "source",
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Return `(host, documents, failures, rates, rejected_for, rejected)` with per-rule failures and smoothed rates."""
        return self._verdicts(self._measured(docs, host), earlier)

    def keep_good(
        self,
        docs: DataFrame,
        host: Column | str = "source",
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows that `judge` marks as kept, with all input columns.

        Text is shuffled only if there are too many rejected hosts to broadcast.
        """
        return self.keep_by_verdicts(docs, self.hosts(docs, host, earlier), host)

    def keep_by_verdicts(
        self, docs: DataFrame, verdicts: DataFrame, host: Column | str = "source"
    ) -> DataFrame:
        """Filter like `keep_good` using precomputed output of `hosts`. Hosts missing from it are not rejected."""
        rejected_hosts = verdicts.filter("rejected").select("host", "documents")
        joined, verdict_col = _join_host_verdicts(
            docs, _cast_to_string(host), rejected_hosts
        )
        failed_rules = transform(
            array(compute_text_metrics(col("text"))), self._failed_rules
        )[0]
        return joined.filter(
            col(verdict_col).isNull() & (size(failed_rules) == 0)
        ).drop(verdict_col)

    def priors(self, host_counts: DataFrame) -> dict[str, BetaPrior]:
        """Fit a prior for each rule and for `ANY_RULE` from the per-host `documents` and `failures` counts."""
        priors = dict.fromkeys(self._limits(), BetaPrior(mean=0.0, documents=0.0))
        for _ in range(PRIOR_PASSES):
            moments = (
                prior.moments(col("failures")[name], col("documents"))
                for name, prior in priors.items()
            )
            priors = dict(
                zip(
                    priors,
                    map(BetaPrior.from_moments, host_counts.agg(*moments).first()),
                )
            )
        return priors

    def _measured(self, docs: DataFrame, host: Column | str) -> DataFrame:
        # Exploding a single-element array stops the optimizer from inlining the metrics expression into every rule.
        metrics = explode(array(compute_text_metrics(col("text")))).alias("measures")
        with_metrics = docs.select(
            "doc_id", _cast_to_string(host).alias("host"), metrics
        )
        return with_metrics.withColumn(
            "failed_rules", self._failed_rules(col("measures"))
        )

    def _failed_rules(self, metrics: Column) -> Column:
        return _matching_condition_names(
            {rule.name: rule.fails(metrics) for rule in self.rules}
        )

    def _verdicts(
        self, with_metrics: DataFrame, earlier: DataFrame | None
    ) -> DataFrame:
        failure_flags = {
            rule.name: array_contains("failed_rules", rule.name) for rule in self.rules
        }
        failure_flags[ANY_RULE] = size("failed_rules") > 0
        failures = struct(
            *(count_if(failed).alias(name) for name, failed in failure_flags.items())
        )
        by_host = with_metrics.filter(col("host").isNotNull()).groupBy("host")
        host_counts = by_host.agg(
            count("*").alias("documents"), failures.alias("failures")
        )
        if earlier is not None:
            sums = struct(
                *(F.sum(col("failures")[name]).alias(name) for name in failure_flags)
            )
            combined = host_counts.unionByName(earlier.select(*host_counts.columns))
            host_counts = combined.groupBy("host").agg(
                F.sum("documents").alias("documents"), sums.alias("failures")
            )
        host_counts = materialize(host_counts)

        priors = self.priors(host_counts)
        rates = {
            name: prior.shrink(col("failures")[name], col("documents"))
            for name, prior in priors.items()
        }
        reasons = _matching_condition_names(
            {name: rates[name] > limit for name, limit in self._limits().items()}
        )
        rates_struct = struct(*(rate.alias(name) for name, rate in rates.items()))
        return host_counts.withColumns(
            {
                "rates": rates_struct,
                "rejected_for": reasons,
                "rejected": size(reasons) > 0,
            }
        )

    def _limits(self) -> dict[str, float]:
        return {
            **{rule.name: rule.max_host_rate for rule in self.rules},
            ANY_RULE: self.max_failing_rate,
        }


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.` or trailing dot, or null if it has no host."""
    host = regexp_extract(
        url,
        r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)",
        1,
    )
    return nullif(regexp_replace(lower(host), r"\Awww\.|\.\z", ""), lit(""))


def _join_host_verdicts(
    rows: DataFrame, host: Column, verdicts: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join host verdicts without skew, returning the result and the unique name of its verdict struct column.

    The join key is the host's SHA-256, so verdict size does not depend on host name length. Heavy
    hitters are broadcast. Their rows and null-host rows are salted in case the second join needs a shuffle.
    """
    heavy_col, light_col, salt_col = map(unique_name, ("heavy", "light", "salt"))
    is_heavy = (
        col("documents")
        > (verdicts.agg(F.sum("documents")).first()[0] or 0) / MAX_HEAVY_HOSTS
    )
    keyed = verdicts.withColumns({"host": sha2("host", 256), "salt": lit(0)})
    heavy_hosts = broadcast(keyed.filter(is_heavy).select(struct("*").alias(heavy_col)))
    light_hosts = broadcast_if_small(
        materialize(keyed.filter(~is_heavy).select(struct("*").alias(light_col)))
    )

    join_key = sha2(host, 256)
    needs_salt = col(heavy_col).isNotNull() | host.isNull()
    rows = rows.join(heavy_hosts, join_key == col(heavy_col)["host"], "left")
    rows = rows.withColumn(
        salt_col, when(needs_salt, spark_partition_id()).otherwise(0)
    )
    rows = rows.join(
        light_hosts,
        [join_key == col(light_col)["host"], col(salt_col) == col(light_col)["salt"]],
        "left",
    )
    return (
        rows.withColumn(heavy_col, coalesce(heavy_col, light_col)).drop(
            light_col, salt_col
        ),
        heavy_col,
    )


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _cast_to_string(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("string")
