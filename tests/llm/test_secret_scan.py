"""All keys and passwords in this module are synthetic test data."""

import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import avg, col, lit

from millrace.llm.secret_scan import SecretForest, find_candidates, scan_secrets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_dataframe, collect_tuples

FAKE_SECRET = "q7Hx0LmZ4tRb9WcE2nVk8sYd"


def labelled_line(doc_id):
    rng = random.Random(doc_id)
    key = "".join(
        rng.choices(
            rng.choice([ascii_letters + digits, "abcdef" + digits]),
            k=rng.randint(24, 44),
        )
    )
    line, path, is_secret = rng.choice(
        [
            (f'token = "{key}"', "src/app.py", True),
            (f"API_KEY={key}", ".env", True),
            (f'token = "{key}"', "tests/test_app.py", False),
            (f"commit {key}", "src/app.py", False),
            (
                f'token = "{rng.choice(["your_token_here", "x" * len(key)])}"',
                ".env",
                False,
            ),
            (
                "".join(
                    rng.choices(["Session", "Factory", "Default", "Provider"], k=4)
                ),
                "src/app.py",
                False,
            ),
        ]
    )
    return (
        doc_id,
        f"{generate_text(doc_id, 5)} {line} {generate_text(-doc_id, 5)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def findings(spark):
    docs_df = make_dataframe(
        spark, f"{DOCUMENT_SCHEMA}, is_secret boolean", map(labelled_line, range(1200))
    )
    return find_candidates(docs_df, keep=("doc_id", "is_secret"))


@pytest.fixture(scope="module")
def forest(findings):
    return SecretForest.fit(findings.where("doc_id < 800"), max_training_rows=600)


def test_candidate_offsets_are_in_code_points(spark):
    pem_block = "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----"
    text = f"😀 password: 'hunter2!' and db://app:s3cret@host, {FAKE_SECRET}. {pem_block} plain words, key: short"
    candidates = collect_tuples(
        find_candidates(documents(spark, [text])), "start", "end", "value"
    )
    assert [value for _, _, value in candidates] == [
        "hunter2!",
        "s3cret",
        FAKE_SECRET,
        pem_block,
        "short",
    ]
    assert all(text[start:end] == value for start, end, value in candidates)


def test_finds_candidates_after_long_names_and_prefixes(spark):
    lines = [
        f"db://{'u' * 5000}:pw1@host",
        f"password{' ' * 300}=\t 'pw2'",
        "'key' => 'pw3'",
        f"{'LONG_' * 9}PWD=p!4",
    ]
    candidates = collect_tuples(
        find_candidates(documents(spark, lines)), "doc_id", "start", "end", "value"
    )
    assert [value for *_, value in candidates] == ["pw1", "pw2", "pw3", "p!4"]
    assert all(
        lines[doc_id][start:end] == value for doc_id, start, end, value in candidates
    )


def test_substring_match_is_not_treated_as_test_path(spark, forest):
    paths = ["latest-news", "src/inspector.py", "web", "tests/test_app.py"]
    docs_df = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, f'token = "{FAKE_SECRET}"', path)
            for doc_id, path in enumerate(paths)
        ],
    )
    assert collect_tuples(
        scan_secrets(docs_df, forest).where("is_secret"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_compiled_trees_match_fitted_forest_probabilities(findings, monkeypatch):
    original_fit = RandomForestClassifier.fit
    predictions = []

    def fit_and_predict(estimator, train_df):
        model = original_fit(estimator, train_df)
        feature_cols = train_df.drop("features").columns
        predictions_df = model.transform(train_df).select(
            *feature_cols, vector_to_array("probability")[1].alias("own")
        )
        predictions.append(predictions_df.toArrow())
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_predict)
    noisy_df = findings.withColumn(
        "is_secret", col("is_secret") != (col("doc_id") % 5 == 0)
    )
    forest = SecretForest.fit(noisy_df, trees=5)
    scores = collect_tuples(
        forest.judge(findings.sparkSession.createDataFrame(predictions[0])),
        "own",
        "probability",
    )
    assert len(set(scores)) > 20 and all(
        actual == pytest.approx(expected) for expected, actual in scores
    )


def test_filters_false_positives_and_flags_secrets_on_held_out_data(findings, forest):
    scored_df = forest.judge(findings.where("doc_id >= 800"))
    flag_rates = dict(
        collect_tuples(
            scored_df.groupBy("is_secret").agg(
                avg((col("probability") >= 0.5).cast("int"))
            )
        )
    )
    assert flag_rates[True] >= 0.99 and flag_rates[False] <= 0.01


def test_fully_scans_edge_case_rows_without_python_udfs_or_shuffle(
    spark, forest, capsys
):
    line = f' token = "{FAKE_SECRET}"'
    rows = [
        *make_edge_case_rows(),
        (None, line, None),
        (7, line, ".env"),
        (7, line, ".env"),
        (8, "a" * 200_000 + line, ".env"),
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    findings_df = scan_secrets(docs_df, forest)
    assert collect_tuples(findings_df.where("is_secret"), "doc_id", "start") == [
        (None, 10),
        (7, 10),
        (7, 10),
        (8, 200_010),
    ]
    assert not re.search(
        "Python|Pandas|ArrowEval|UDF|Exchange", get_physical_plan(findings_df, capsys)
    )
    assert scan_secrets(docs_df.limit(0), forest).isEmpty()


def test_flags_all_candidates_without_training_labels(spark, findings):
    untrained_forest = SecretForest.fit(
        findings.withColumn("is_secret", lit(None).cast("boolean"))
    )
    result_df = scan_secrets(
        documents(spark, [FAKE_SECRET]), untrained_forest, threshold=1.0
    )
    assert collect_tuples(result_df, "probability", "is_secret") == [(1.0, True)]
