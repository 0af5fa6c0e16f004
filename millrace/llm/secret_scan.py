"""Secret scanning for text, with a random forest to filter out false positives.

Broad regexes generate candidates. A forest trained on manually labelled findings scores each one
by its length, character transitions, dictionary coverage, path and neighbouring words. The
forest is compiled into one column expression, so a scan is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from millrace.llm.frames import hash_sample
from millrace.llm.spans import matches
from millrace.workspace import Scratch

KEY_NAME_PATTERN = r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth(?:orization)?|bearer"
# Key prefixes used by well-known issuers.
ISSUER_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-|npm_|eyJ|-----BEGIN"
# The text between a key name and its value, and between a URL's scheme and its password.
ASSIGNMENT_PATTERN = r"""["']?\h*+(?::=|=>|[:=])\h*+["']?"""
URL_USER_PATTERN = r"://[^\s/:@]*+:"
# Matches a private key block, a URL password or assigned value (with its prefix), or any long run of key characters.
CANDIDATE_PATTERN = (
    r"-----BEGIN[A-Z\x20]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END[A-Z\x20]{0,20}PRIVATE KEY-----)?"
    rf"|{URL_USER_PATTERN}[^\s/@]++(?=@)"
    rf"""|(?=["'\h:=])(?<=[A-Za-z])(?={ASSIGNMENT_PATTERN})(?<=(?i:{KEY_NAME_PATTERN}))(?>{ASSIGNMENT_PATTERN})[^\s"',;]++"""
    r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{20})[A-Za-z0-9_+/-]++"
    rf"""(?!(?<=(?i:{KEY_NAME_PATTERN}))(?>{ASSIGNMENT_PATTERN})[^\s"',;=])(?:\.[A-Za-z0-9_-]{{16,}}+)*+={{0,2}}"""
)
# Words that indicate a placeholder or missing value.
PLACEHOLDER_WORDS = "your|here|change|insert|replace|redacted|placeholder|example|todo|default|required|string|none|null|true|false"
# Common substrings of words, identifiers and placeholders.
DICTIONARY = """
    access account admin api app auth base build cache change class client code config connect content create data
    default delete demo dummy env error event example factory fake field file get handle here host index info insert
    item key line list load local login main manage message method model module name none null object page pass path
    place holder private provide public read redacted replace request response sample secret server service session
    set source store string system table test text todo token type update user util value view word write your
    able and ance ate ble con ent est for ight ing ion ist ity ment ness ous pre pro sch ter the tion ung ver with
""".split()


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, stored as one SQL expression over the feature columns per tree."""

    trees: Sequence[str]
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = tuple(DICTIONARY),
        trees: int = 24,
        max_depth: int = 7,
        max_training_rows: int = 10_000,
    ) -> SecretForest:
        """Train on labelled candidates `(value, before, after, path, is_secret)`.

        Uses a hash-based sample of at most `max_training_rows` distinct findings. Rows with a null value
        or label are dropped. With no training rows, the model classifies every candidate as a secret.
        """
        labelled = findings.select(
            "value",
            "before",
            "after",
            "path",
            col("is_secret").cast("double").alias("label"),
        )
        feature_names = list(_build_feature_columns(dictionary))
        with Scratch(findings.sparkSession) as scratch:
            labelled = scratch.keep(
                labelled.dropna(subset=["value", "label"]).distinct()
            )
            sampled = hash_sample(
                labelled,
                xxhash64(*labelled.columns),
                max_training_rows,
                labelled.count(),
            )
            training_data = scratch.keep(_with_features(sampled, dictionary))
            if training_data.isEmpty():
                return cls(["1D"], dictionary)
            vectors = VectorAssembler(
                inputCols=feature_names, outputCol="features"
            ).transform(training_data.coalesce(1))
            model_dir = scratch.path("forest")
            classifier = RandomForestClassifier(
                numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
            )
            classifier.fit(vectors).save(model_dir)
            node_rows = findings.sparkSession.read.parquet(
                f"{model_dir}/data"
            ).collect()
        nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
        return cls(
            [
                _tree_to_sql(nodes, tree_id, 0, feature_names)
                for tree_id in range(trees)
            ],
            dictionary,
        )

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add the `probability` that each row from `find_candidates` is a secret, averaged over the trees."""
        probability = expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")
        return _with_features(candidates, self.dictionary).select(
            *candidates.columns, probability.alias("probability")
        )


def find_candidates(
    docs: DataFrame, path_col: str = "source", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `(*keep, path, start, end, value, before, after)` for each potential secret in the full `text`."""
    candidates = docs.select(
        *keep,
        col(path_col).alias("path"),
        inline(matches(col("text"), CANDIDATE_PATTERN)),
    )
    # Lookbehinds must have bounded length, so the prefix is matched with the value and then moved to `before`.
    prefix = regexp_extract(
        "value", rf"\A(?:{URL_USER_PATTERN}|{ASSIGNMENT_PATTERN})", 0
    )
    context = concat(
        "before",
        regexp_replace(
            regexp_replace(prefix, r"\h+", " "), URL_USER_PATTERN, "://user:"
        ),
    )
    value = substr("value", F.length(prefix) + 1)
    return candidates.withColumns(
        {"start": col("start") + F.length(prefix), "value": value, "before": context}
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return `(doc_id, path, start, end, value, probability, is_secret)` for all candidates, including non-secrets.

    Offsets are in code points and `end` is exclusive. Null or empty text has no candidates, a null path
    is treated as empty, and null ids are passed through. Duplicate rows produce duplicate findings.
    The threshold is inclusive, other columns are ignored, and empty input produces empty output.
    """
    scored = forest.judge(find_candidates(docs, path_col)).drop("before", "after")
    return scored.withColumn("is_secret", col("probability") >= threshold)


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    char_codes = transform(split("value", ""), lambda char: F.ascii(char))
    features = _build_feature_columns(dictionary).items()
    return candidates.withColumn("codes", char_codes).withColumns(
        {name: coalesce(feature.cast("double"), lit(0.0)) for name, feature in features}
    )


def _build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    path = lower("path")
    before = lower(F.right("before", lit(40)))
    after = lower(F.left("after", lit(30)))
    code_deltas = zip_with(
        "codes", F.slice("codes", 2, length), lambda code, next_code: next_code - code
    )
    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def context_contains(words: str) -> Column:
        return concat_ws(" ", before, after).rlike(rf"(?<![a-z])(?:{words})(?![a-z])")

    def path_contains(words: str) -> Column:
        return path.rlike(rf"(?<![a-z])(?:{words})s?(?![a-z])")

    return {
        "length": length,
        "distinct_characters": size(array_distinct("codes")),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "sign_share": match_ratio("[^A-Za-z0-9]"),
        "hex_share": match_ratio("[0-9A-Fa-f]"),
        "class_changes": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        / length,
        "vowel_changes": regexp_count(value, lit("(?i)[b-df-hj-np-tv-xz][aeiouy]"))
        / length,
        "repeats_and_runs": size(
            F.filter(code_deltas, lambda delta: delta.between(0, 1))
        )
        / length,
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "placeholder_coverage": match_ratio(f"(?i){PLACEHOLDER_WORDS}"),
        "issuer_prefix": value.rlike(f"^(?:{ISSUER_PREFIX_PATTERN})"),
        "is_variable": value.rlike(r"^(?:\$[{(A-Z]|<|\{\{|%[A-Z])|[(\[]$|\(\)$"),
        "in_test_path": path_contains("test|spec|mock|fixture|example|sample"),
        "in_prose_path": path_contains("doc|readme|md|rst|txt"),
        "in_generated_path": path_contains("lock|sum|vendor|node_module|min|map"),
        "in_settings_path": path_contains(
            "conf|config|setting|secret|credential|env|ini|ya?ml|properties|tfvar|pem"
        ),
        "after_key_name": before.rlike(rf"(?:{KEY_NAME_PATTERN})\W{{1,6}}$|://user:$"),
        "is_assigned": before.rlike(r"""[:=]>?\s?["']?$"""),
        "near_digest_word": context_contains(
            "sha|md|hash|digest|checksum|commit|revision|etag|integrity|uuid|id|public"
        ),
        "near_placeholder_word": context_contains(
            "example|sample|dummy|fake|placeholder|todo|replace"
        ),
    }


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_names: Sequence[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"IF({feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
