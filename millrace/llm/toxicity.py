"""Toxicity scoring with weak supervision (Ratner et al., Data Programming, 2016).

1. Learn corpus-specific toxic lexicons from any provided labels and add them to the general labelling functions.
2. Apply every labelling function to every document and fit a label model to the vote pattern counts.
3. Train a logistic regression on word and vote features, using the label model's posteriors as targets.

A document's score depends only on its text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    median,
    when,
    xxhash64,
)

from millrace.llm.batches import to_list_array, map_texts, lengths_to_offsets
from millrace.llm.frames import broadcast_if_small, hash_sample, join_lookup_table
from millrace.llm.hashing import compute_shingle_sets
from millrace.llm.label_model import LabelModel
from millrace.llm.learning import Adam, sigmoid
from millrace.llm.voters import (
    GENERAL_LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
    split_words,
    find_vocabulary_matches,
)
from millrace.operators.keyed import null_safe_join
from millrace.workspace import Scratch

TOXICITY_THRESHOLD = 0.7
# The vote pattern table is fitted in a single process. With n labelling functions, it has up to 2 ** n rows per label.
MAX_LABELLING_FUNCTIONS = 20
FAMILY_SHINGLES, FAMILY_SHINGLE_WORDS = 4, 5
GRADIENT_DESCENT_STEPS = 400


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Training configuration for the toxicity model.

    A word is added to one of the `lexicons` if the toxic fraction of its labelled documents exceeds
    `lexicon_precision`. Its evidence, the log-likelihood ratio against the base rate, must also exceed the
    log of the document count by `lexicon_evidence`, since larger corpora produce more spurious correlations.
    The classifier can weight weaker words, so it uses every word down to `feature_evidence`, with no size cap.

    Supervised steps use bounded samples: at most `max_labelled_rows` labelled documents for the lexicons,
    and at most `max_training_rows` distinct texts for the classifier, half from each predicted class.
    The label model uses counts from every document.
    """

    voters: Sequence[LabellingFunction] = GENERAL_LABELLING_FUNCTIONS
    lexicons: int = 5
    lexicon_precision: float = 0.8
    lexicon_evidence: float = 2.0
    feature_evidence: float = -2.0
    max_labelled_rows: int = 250_000
    max_training_rows: int = 20_000
    ridge: float = 0.02

    def __post_init__(self) -> None:
        if (
            not self.voters
            or len(self.voters) + self.lexicons > MAX_LABELLING_FUNCTIONS
        ):
            raise ValueError(
                f"give at least one voter, and at most {MAX_LABELLING_FUNCTIONS} together with the lexicons"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per labelling function, one per entry in `words`, and a final bias term."""

    voters: Sequence[LabellingFunction]
    label_model: LabelModel
    words: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame | None = None,
        config: WeakSupervisionConfig = WeakSupervisionConfig(),
    ) -> ToxicityModel:
        """Train on `(doc_id, text)` documents with optional `(doc_id, toxic)` labels.

        Label rows containing nulls are ignored, and a document with conflicting labels is treated as toxic.
        With no documents or no toxicity signal, the model gives every text a low score.
        """
        spark = docs_df.sparkSession
        texts_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
        labels_df = (
            spark.sql("SELECT 0L AS doc_id, 0 AS toxic LIMIT 0")
            if labels_df is None
            else labels_df
        )
        labels_df = labels_df.select(
            "doc_id", (col("toxic").cast("double") > 0).alias("toxic")
        ).dropna()
        with Scratch(spark) as scratch:
            labels_df = broadcast_if_small(
                scratch.keep(
                    labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                )
            )
            label_sample_df = scratch.keep(
                hash_sample(
                    labels_df,
                    xxhash64("doc_id"),
                    config.max_labelled_rows,
                    labels_df.count(),
                )
            )
            labelling_fns = (
                *config.voters,
                *_learn_labelling_functions(
                    texts_df.join(broadcast_if_small(label_sample_df), "doc_id"),
                    config,
                    scratch,
                ),
            )
            votes_df = texts_df.select(
                "doc_id",
                xxhash64("text").alias("text_hash"),
                _vote_bitmask(labelling_fns).alias("ballot"),
            )
            votes_df = scratch.keep(votes_df.join(labels_df, "doc_id", "left"))
            label_model, toxic_bitmasks = _fit_label_model(votes_df, labelling_fns)

            sample = _sample_training_data(
                votes_df, label_model, toxic_bitmasks, config.max_training_rows // 2
            )
            examples_df = texts_df.join(
                broadcast(spark.createDataFrame(sample)),
                xxhash64("text") == col("text_hash"),
            )
            examples_df = scratch.keep(
                examples_df.select("text", "target", "weight").distinct()
            )
            labelled_df = examples_df.withColumns(
                {"toxic": col("target") >= 0.5, "doc_id": xxhash64("text")}
            )
            words = _find_discriminative_words(
                _with_duplicate_weights(labelled_df, scratch),
                0.0,
                config.feature_evidence,
                config,
            )
            model = cls(
                labelling_fns,
                label_model,
                words,
                np.zeros(len(labelling_fns) + len(words) + 1),
            )
            features = map_texts("text", model.features, "array<long>").alias(
                "features"
            )
            training_table = examples_df.select(features, "target", "weight").toArrow()
        return replace(
            model,
            weights=_fit_logistic(training_table, len(model.weights), config.ridge),
        )

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's active feature indices into `weights`: its votes, vocabulary words and the bias."""
        words = split_words(texts)
        all_rows = np.arange(len(texts))
        vote_rows, vote_idx = np.nonzero(
            apply_labelling_functions(self.voters, texts, words)
        )
        word_rows, vocab_idx = find_vocabulary_matches(words, self.words)
        rows = np.concatenate([vote_rows, word_rows, all_rows])
        columns = np.concatenate(
            [
                vote_idx,
                len(self.voters) + vocab_idx,
                np.full_like(all_rows, len(self.weights) - 1),
            ]
        )
        return to_list_array(
            columns[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows)),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null text is scored as an empty string."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = self.features(texts)
            logits = np.add.reduceat(
                self.weights[features.values.to_numpy()],
                features.offsets.to_numpy()[:-1],
            )
            return pa.array(sigmoid(logits))

        return map_texts(text, score_batch, "double")


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, preserving all other columns and all rows, including duplicates and null IDs."""
    return docs_df.withColumn("score", model.score("text"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, unchanged."""
    return docs_df.filter(model.score("text") < threshold)


def _learn_labelling_functions(
    labelled_df: DataFrame, config: WeakSupervisionConfig, scratch: Scratch
) -> list[LabellingFunction]:
    """Build lexicon-based labelling functions from the discriminative words in labelled texts."""
    words = _find_discriminative_words(
        _with_duplicate_weights(labelled_df, scratch),
        config.lexicon_precision,
        config.lexicon_evidence,
        config,
    )
    return [
        LabellingFunction(f"learnt {i}", words[i :: config.lexicons])
        for i in range(min(config.lexicons, len(words)))
    ]


def _with_duplicate_weights(examples_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `share`, which weights each toxic text by the inverse size of its duplicate cluster.

    Without this, every word in a duplicated toxic text would appear discriminative.
    """
    cluster_sizes_df = scratch.keep(
        _estimate_cluster_sizes(examples_df.filter("toxic"), scratch)
    )
    joined_df, cluster_col = join_lookup_table(
        examples_df, cluster_sizes_df, {"doc_id": col("doc_id")}
    )
    return joined_df.withColumn("share", 1 / coalesce(col(cluster_col)["size"], lit(1)))


def _estimate_cluster_sizes(texts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `(doc_id, size)` for texts with exact or near duplicates.

    Cluster size is estimated as the median document frequency of the text's smallest shingle hashes.
    """

    def get_min_shingles(batch: pa.Array) -> pa.Array:
        return pc.list_slice(
            to_list_array(*compute_shingle_sets(batch, FAMILY_SHINGLE_WORDS)),
            0,
            FAMILY_SHINGLES,
        )

    shingles_df = scratch.keep(
        texts_df.select(
            "doc_id", map_texts("text", get_min_shingles, "array<long>").alias("keys")
        )
    )
    shingles_df = shingles_df.select("doc_id", explode("keys").alias("key"))
    counts_df = null_safe_join(shingles_df, shingles_df.groupBy("key").count(), ["key"])
    sizes_df = counts_df.groupBy("doc_id").agg(median("count").alias("size"))
    return sizes_df.filter(col("size") > 1)


def _find_discriminative_words(
    examples_df: DataFrame,
    min_precision: float,
    min_evidence: float,
    config: WeakSupervisionConfig,
) -> list[str]:
    """Return words significantly overrepresented in the toxic `(text, toxic, share)` rows, strongest evidence first."""
    total_weight, toxic_weight = examples_df.agg(
        F.sum("share"), F.sum(when(col("toxic"), col("share")))
    ).first()
    if not toxic_weight or toxic_weight == total_weight:
        return []
    tokenized_df = examples_df.select(
        "toxic", "share", map_texts("text", split_words, "array<string>").alias("words")
    )
    words_df = tokenized_df.select(
        "toxic",
        "share",
        explode(array_distinct(array_remove("words", ""))).alias("word"),
    )
    counts_df = words_df.groupBy("word").agg(
        F.round(F.sum(when(col("toxic"), col("share"))), 6).alias("hits"),
        count_if(~col("toxic")).alias("misses"),
    )
    hits = col("hits")
    misses = col("misses")
    base_rate = toxic_weight / total_weight
    precision = hits / (hits + misses + 0.5)
    evidence = hits * log(precision / base_rate) + misses * log(
        (1 - precision) / (1 - base_rate)
    )
    selected_df = counts_df.filter(
        (precision > max(base_rate, min_precision))
        & (evidence >= math.log(total_weight) + min_evidence)
    )
    return [
        word
        for (word,) in selected_df.orderBy(evidence.desc(), "word")
        .select("word")
        .collect()
    ]


def _vote_bitmask(labelling_fns: Sequence[LabellingFunction]) -> Column:
    """Encode each text's votes as a bitmask with one bit per labelling function."""

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            apply_labelling_functions(labelling_fns, texts, split_words(texts))
            @ (1 << np.arange(len(labelling_fns)))
        )

    return map_texts("text", encode_votes, "long")


def _unpack_votes_and_labels(
    table: pa.Table, num_functions: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = (
        table["ballot"].to_numpy()[:, None] >> np.arange(num_functions) & 1
    ).astype(bool)
    return votes, table["toxic"].cast(pa.float64()).to_numpy()


def _fit_label_model(
    votes_df: DataFrame, labelling_fns: Sequence[LabellingFunction]
) -> tuple[LabelModel, np.ndarray]:
    """Fit the label model on all vote patterns and return it with the vote bitmasks it classifies as toxic."""
    table = votes_df.groupBy("ballot", "toxic").count().toArrow()
    table = table.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    votes, labels = _unpack_votes_and_labels(table, len(labelling_fns))
    model = LabelModel.fit(
        votes,
        table["count"].to_numpy(),
        labels,
        np.array([fn.toxic for fn in labelling_fns]),
    )
    return model, np.unique(table["ballot"].to_numpy()[model.posterior(votes) >= 0.5])


def _sample_training_data(
    votes_df: DataFrame,
    model: LabelModel,
    toxic_bitmasks: np.ndarray,
    max_per_class: int,
) -> pa.Table:
    """Return `(text_hash, target, weight)` for at most `max_per_class` distinct texts per predicted class.

    The target is the provided label, or the posterior if there is none. The weight corrects for the
    classes' different sampling rates.
    """
    toxic_bitmasks_df = votes_df.sparkSession.createDataFrame(
        pa.table({"ballot": toxic_bitmasks})
    ).withColumn("side", lit(1))
    texts_df = votes_df.groupBy("text_hash", "ballot").agg(
        F.max("toxic").alias("toxic")
    )
    texts_df = texts_df.join(broadcast(toxic_bitmasks_df), "ballot", "left").fillna(
        {"side": 0}
    )
    class_counts = np.array(
        texts_df.agg(
            *(count_if(col("side") == class_id) for class_id in (0, 1))
        ).first()
    )
    samples = [
        hash_sample(
            texts_df.filter(col("side") == class_id),
            col("text_hash"),
            max_per_class,
            int(total),
        ).toArrow()
        for class_id, total in enumerate(class_counts)
    ]
    table = pa.concat_tables(samples)
    sample_sizes = np.array([len(sample) for sample in samples])
    votes, labels = _unpack_votes_and_labels(table, len(model.parents))
    sampling_rates = (sample_sizes + 1) / (class_counts + 1)
    weights = np.repeat(sampling_rates.max() / sampling_rates, sample_sizes)
    targets = np.where(np.isnan(labels), model.posterior(votes), labels)
    return pa.table(
        {"text_hash": table["text_hash"], "target": targets, "weight": weights}
    )


def _fit_logistic(examples: pa.Table, num_features: int, ridge: float) -> np.ndarray:
    """Minimise weighted cross-entropy with soft targets. A synthetic empty, non-toxic example regularises the bias."""
    features = examples["features"].combine_chunks()
    rows = np.append(pc.list_parent_indices(features).to_numpy(), len(features))
    columns = np.append(features.flatten().to_numpy(), num_features - 1)
    targets = np.append(examples["target"].to_numpy(), 0)
    row_weights = np.append(examples["weight"].to_numpy(), 1)
    weights = np.zeros(num_features)
    optimizer = Adam([weights])
    for step in range(GRADIENT_DESCENT_STEPS):
        errors = row_weights * (sigmoid(np.bincount(rows, weights[columns])) - targets)
        optimizer.step(
            [np.bincount(columns, errors[rows], num_features) + ridge * weights],
            0.5 * (1 - step / GRADIENT_DESCENT_STEPS),
        )
    return weights
