"""The toxic text in these tests is synthetic."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from millrace.llm import queries
from millrace.llm.label_model import LabelModel
from millrace.llm.toxicity import (
    WeakSupervisionConfig,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.tables import make_dataframe, collect_tuples

SLANG = [f"zork{letter}" for letter in "abcdefgh"]


def generate_toxic_text(seed, toxic_words):
    return f"{generate_text(seed, 20)} {', '.join(random.Random(seed).sample(toxic_words, 3))}! {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def slang_model(spark):
    texts = [
        generate_toxic_text(n, SLANG) if n % 10 == 0 else generate_text(n)
        for n in range(1200)
    ]
    texts += [generate_toxic_text(0, SLANG) + " bystander"] * 60
    labels = [(n, int(n % 10 == 0 or n >= 1200)) for n in range(400, len(texts))] + [
        (None, 1),
        (1, None),
    ]
    return ToxicityModel.fit(
        documents(spark, texts),
        make_dataframe(spark, "doc_id long, toxic int", labels),
        WeakSupervisionConfig(max_training_rows=600),
    )


def test_label_model_learns_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], 0.7, [0.01, 0.01, 0.02, 0.02, 0.01, 0.1]
    )
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(7, bool)
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.accuracies == pytest.approx(
        [y_true[column].mean() for column in votes.T], abs=0.03
    )
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 2) == y_true
    ).mean() + 0.05


def test_posteriors_match_enumerated_joint_distribution():
    conditional_probs = np.random.default_rng(0).uniform(0.05, 0.95, (2, 2, 4))
    model = LabelModel(0.2, np.array([-1, 0, 1, -1]), conditional_probs, np.zeros(4))
    patterns = list(product([False, True], repeat=4))

    def joint_prob(label, votes):
        vote_probs = (
            conditional_probs[label, int(parent >= 0 and votes[parent]), n]
            for n, parent in enumerate(model.parents)
        )
        return [0.8, 0.2][label] * math.prod(
            prob if vote else 1 - prob for vote, prob in zip(votes, vote_probs)
        )

    assert sum(
        joint_prob(label, votes) for label in (0, 1) for votes in patterns
    ) == pytest.approx(1)
    expected = [
        joint_prob(1, votes) / (joint_prob(0, votes) + joint_prob(1, votes))
        for votes in patterns
    ]
    assert model.posterior(np.array(patterns)) == pytest.approx(expected)


def test_scores_match_reference_and_score_at_threshold_is_dropped(spark, slang_model):
    def reference_score(text):
        words = set(re.findall("[a-z0-9]+", text.lower()))
        voters = slang_model.voters
        votes = [
            words & set(voter.words)
            or (voter.pattern and re.search(voter.pattern, text))
            for voter in voters
        ]
        features = [*votes, *(word in words for word in slang_model.words), True]
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight
                    for weight, is_active in zip(slang_model.weights, features)
                    if is_active
                )
            )
        )

    texts = [
        "",
        generate_text(1),
        generate_toxic_text(2, SLANG),
        "Zorka, zorka!",
        "You are an idiot, shut up",
        "thanks, zorkb",
    ]
    scores = [
        score
        for _, score in collect_tuples(
            score_toxicity(documents(spark, texts), slang_model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)))
    assert drop_toxic(
        documents(spark, texts[3:4]), slang_model, threshold=scores[3]
    ).isEmpty()


def test_learns_entire_large_vocabulary_and_treats_conflicting_labels_as_toxic(spark):
    rng = random.Random(0)
    slang = [f"zork{n}" for n in range(21_000)]
    texts = [" ".join(rng.sample(slang, len(slang))) for _ in range(8)] + [
        generate_text(n) for n in range(200)
    ]
    labels = [(doc_id, 0) for doc_id in range(len(texts))] + [
        (doc_id, 1) for doc_id in range(8)
    ]
    model = ToxicityModel.fit(
        documents(spark, texts), make_dataframe(spark, "doc_id long, toxic int", labels)
    )
    learned_words = {
        word
        for voter in model.voters
        if voter.name.startswith("learnt")
        for word in voter.words
    }
    assert learned_words == set(slang) == set(model.words)


def test_learns_corpus_slang_without_bias_from_duplicates(spark, slang_model):
    learned_words = {
        word
        for voter in slang_model.voters
        if voter.name.startswith("learnt")
        for word in voter.words
    }
    assert learned_words == set(SLANG)
    unseen_texts = [
        generate_text("new", 5000) + " ZORKA zorkb",
        generate_toxic_text(7777, SLANG),
        generate_text("new") + " bystander",
        None,
    ]
    assert collect_tuples(
        drop_toxic(documents(spark, unseen_texts), slang_model), "doc_id"
    ) == [(2,), (3,)]


def test_builtin_voters_detect_toxicity_without_labels(spark, no_broadcasts):
    insults = ["you idiot", "pathetic", "vermin", "shut up", "moron"]
    docs = documents(
        spark,
        [
            (
                generate_toxic_text(n, insults)
                if n % 10 == 0
                else f"{generate_text(n)} thanks"
            )
            for n in range(300)
        ],
    )
    assert collect_tuples(drop_toxic(docs, ToxicityModel.fit(docs)), "doc_id") == [
        (n,) for n in range(300) if n % 10
    ]


def test_vocabulary_excludes_benign_words_from_toxic_near_duplicates(spark):
    near_duplicates = [
        f"{generate_text('copied', 200)} bystander you idiot, pathetic vermin {n}"
        for n in range(40)
    ]
    other_texts = [
        (
            generate_toxic_text(n, ["you idiot", "pathetic", "vermin"])
            if n % 10 == 0
            else generate_text(n)
        )
        for n in range(300)
    ]
    vocabulary = ToxicityModel.fit(
        documents(spark, near_duplicates + other_texts)
    ).words
    assert "idiot" in vocabulary and "bystander" not in vocabulary


def test_edge_case_documents_score_low_and_preserve_columns(spark):
    docs = make_edge_case_documents(spark)
    model = ToxicityModel.fit(
        docs,
        make_dataframe(spark, "doc_id long, toxic int", [(5, 0), (5, 0), (None, None)]),
    )
    assert collect_tuples(drop_toxic(docs, model)) == collect_tuples(docs)
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    assert len(set(collect_tuples(scored_df.filter("doc_id <= 3"), "score"))) == 1


def test_model_fit_on_empty_corpus_scores_low(spark):
    docs = documents(spark, ["some text"])
    model = ToxicityModel.fit(docs.limit(0))
    assert score_toxicity(docs, model).first()["score"] < 0.2
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_predicts_held_out_sample_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample.path}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, sample.path)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        collect_tuples(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.6
