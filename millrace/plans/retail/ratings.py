"""Rating prediction for user-item pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    xxhash64,
)

from millrace.operators.keyed import null_safe_join
from millrace.plans.retail.catalog import (
    HIGHEST_RATING,
    LOWEST_RATING,
    has_valid_rating,
)
from millrace.workspace import Scratch, materialize

HOLDOUT_MODULUS = 5
SHRINKAGE_GRID = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
VALIDATION_MODULUS = 5
NUM_ITERATIONS = 2


class RatingModel:
    """Predicts a rating as the global mean plus an item effect and a user effect (bias terms).

    The two effects are fitted alternately by ridge regression (the baseline predictor of Koren, Factor
    in the Neighbors, 2010). Most users rate too few items for latent factors to improve predictions.
    The model is stored as three tables in a directory, so fitting and scoring scale as ordinary joins.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Load a stored model."""
        self._mean = spark.read.parquet(f"{path}/mean").first()["mean"]
        self._effects = {
            key: spark.read.parquet(f"{path}/{key}") for key in ("item_id", "user_id")
        }

    @classmethod
    def fit(
        cls,
        ratings_df: DataFrame,
        path: str,
        shrinkage: float | None = None,
        num_iterations: int = NUM_ITERATIONS,
    ) -> RatingModel:
        """Fit on materialized `(user_id, item_id, rating_score)` rows and save the model to a new directory.

        `shrinkage` is the regularization strength: a pseudo-count of average ratings that shrinks each
        effect towards zero. If omitted, it is tuned on `ratings_df` only.
        """
        spark = ratings_df.sparkSession
        shrinkage = tune_shrinkage(ratings_df) if shrinkage is None else shrinkage
        midpoint = lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        ratings_df.agg(
            coalesce(avg("rating_score"), midpoint).alias("mean")
        ).write.parquet(f"{path}/mean")
        deviation = (
            col("rating_score") - spark.read.parquet(f"{path}/mean").first()["mean"]
        )

        def fit_effects(
            key: str, other_key: str, other_effects_df: DataFrame | None
        ) -> DataFrame:
            if other_effects_df is None:
                train_df, residual = ratings_df, deviation
            else:
                train_df = null_safe_join(ratings_df, other_effects_df, [other_key])
                residual = deviation - col("effect")
            return train_df.groupBy(key).agg(
                (_deterministic_sum(residual) / (count("*") + shrinkage)).alias(
                    "effect"
                )
            )

        with Scratch(spark) as scratch:
            user_effects_df = None
            for _ in range(num_iterations - 1):
                user_effects_df = scratch.keep(
                    fit_effects(
                        "user_id",
                        "item_id",
                        fit_effects("item_id", "user_id", user_effects_df),
                    )
                )
            fit_effects("item_id", "user_id", user_effects_df).write.parquet(
                f"{path}/item_id"
            )
        fit_effects(
            "user_id", "item_id", spark.read.parquet(f"{path}/item_id")
        ).write.parquet(f"{path}/user_id")
        return cls(spark, path)

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add `cold_start` (true if the user or item was unseen in training) and `predicted_rating`."""
        joined_df = pairs_df
        for key, effects_df in self._effects.items():
            joined_df = joined_df.join(
                effects_df.withColumnRenamed("effect", f"{key}_effect"), key, "left"
            )
        item_effect = col("item_id_effect")
        user_effect = col("user_id_effect")
        prediction = (
            self._mean
            + coalesce(item_effect, lit(0.0))
            + coalesce(user_effect, lit(0.0))
        )
        clipped = least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        cold_start = item_effect.isNull() | user_effect.isNull()
        return joined_df.select(
            *pairs_df.columns,
            cold_start.alias("cold_start"),
            clipped.alias("predicted_rating"),
        )


def tune_shrinkage(ratings_df: DataFrame) -> float:
    """Return the shrinkage with the lowest validation error after one iteration. The grid search runs as one job."""
    is_validation = pmod(xxhash64("user_id", "item_id"), VALIDATION_MODULUS) == 0
    mean = ratings_df.filter(~is_validation).agg(avg("rating_score")).scalar()
    trials_df = ratings_df.select(
        "user_id", "item_id", (col("rating_score") - mean).alias("residual")
    )
    trials_df = trials_df.withColumn("shrinkage", explode(lit(list(SHRINKAGE_GRID))))
    for key in ("item_id", "user_id"):
        effect = _deterministic_sum(col("residual")) / (count("*") + col("shrinkage"))
        effects_df = (
            trials_df.filter(~is_validation)
            .groupBy("shrinkage", key)
            .agg(effect.alias("effect"))
        )
        residual = col("residual") - coalesce("effect", lit(0.0))
        joined_df = null_safe_join(trials_df, effects_df, ["shrinkage", key], "left")
        trials_df = joined_df.withColumn("residual", residual).drop("effect")
    errors_df = (
        trials_df.filter(is_validation)
        .groupBy("shrinkage")
        .agg(_deterministic_sum(col("residual") ** 2).alias("error"))
    )
    best_trial = errors_df.orderBy("error", desc("shrinkage")).first()
    return best_trial["shrinkage"] if best_trial else max(SHRINKAGE_GRID)


def predict_held_out(reviews_df: DataFrame, model_path: str) -> DataFrame:
    """Fit a model on 80% of the valid reviews and predict ratings for the 20% holdout set."""
    valid_df = reviews_df.dropna(subset=["user_id", "item_id"]).filter(
        has_valid_rating()
    )
    ratings_df = materialize(
        valid_df.select("review_id", "user_id", "item_id", "rating_score")
    )
    return RatingModel.fit(ratings_df.filter(~_is_held_out()), model_path).predict(
        ratings_df.filter(_is_held_out())
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point (9 decimal places), so the result is order-independent and the model is reproducible."""
    return F.sum(rint(value * 1e9).cast("decimal(20,0)")).cast("double") / 1e9


def _is_held_out() -> Column:
    return (col("review_id") % HOLDOUT_MODULUS).eqNullSafe(0)
