import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, when

from millrace.plans.retail import queries, ratings, reviews, sql
from millrace.sources.schemas import SHOP_CHANGES
from millrace.sources.tables import read_table
from tests.support.examples import make_change_event
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    records,
    collect_tuples,
)


def test_review_load_is_incremental_and_idempotent(spark, awkward, tmp_path):
    store = reviews.ReviewStore(spark, str(tmp_path))
    first_batch_df, second_batch_df = read_table(
        spark, awkward.path, "shop_changes"
    ).randomSplit([1.0, 1.0], seed=0)
    for batch_df in (second_batch_df, first_batch_df, second_batch_df):
        store.load(batch_df)
    assert_same_rows(store.read(), awkward.sql(sql.STORED_REVIEWS))


def test_invalid_review_is_quarantined_with_failed_rules_and_not_upserted(
    spark, tmp_path
):
    valid_review = {
        "review_id": 1,
        "user_id": 1,
        "item_id": 1,
        "rating_score": 5,
        "review_date": 0,
    }
    invalid_review = valid_review | {"rating_score": 6, "review_date": None}
    store = reviews.ReviewStore(spark, str(tmp_path))
    store.load(
        make_dataframe(
            spark,
            SHOP_CHANGES,
            [
                make_change_event(1, "reviews", 1, valid_review),
                make_change_event(2, "reviews", 1, invalid_review),
            ]
            * 2,
        )
    )
    assert collect_tuples(store.read(), "rating_score") == [(5,)]
    assert collect_tuples(store.quarantine.read(), "log_pos", "failed_rules") == [
        (2, ["rating_score", "review_date"])
    ]


def test_held_out_ratings_do_not_leak_and_saved_model_reproduces_predictions(
    spark, sample, tmp_path
):
    valid_df = spark.createDataFrame(sample.sql(sql.VALID_RATINGS))
    altered_df = valid_df.withColumn(
        "rating_score",
        when(valid_df.review_id % 5 == 0, 1).otherwise(valid_df.rating_score),
    )
    baseline_preds_df = ratings.predict_held_out(valid_df, str(tmp_path / "first"))
    altered_preds_df = ratings.predict_held_out(
        altered_df.repartition(3), str(tmp_path / "second")
    )
    reloaded_preds_df = ratings.RatingModel(spark, str(tmp_path / "first")).predict(
        valid_df.filter("review_id % 5 = 0")
    )
    columns = ("review_id", "predicted_rating")
    assert (
        collect_tuples(baseline_preds_df, *columns)
        == collect_tuples(altered_preds_df, *columns)
        == collect_tuples(reloaded_preds_df, *columns)
    )


def test_tuned_shrinkage_is_low_for_strong_item_effects_and_high_for_noise(spark):
    user_items_df = spark.range(3000).selectExpr(
        "id AS user_id", "id % 1000 AS item_id"
    )
    item_effect_df, noise_df = (
        user_items_df.withColumn("rating_score", 1 + pmod(F.hash(column), 5))
        for column in ("item_id", "user_id")
    )
    assert ratings.tune_shrinkage(item_effect_df) == min(ratings.SHRINKAGE_GRID)
    assert ratings.tune_shrinkage(noise_df) == max(ratings.SHRINKAGE_GRID)
