"""Predict the probability that a unit fails inspection from its readings, line and stage."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nanvl, when

from millrace.workspace import Scratch

FEATURE_COLUMNS = ("temperature", "pressure", "line_number", "routing_stage")
TEST_SPLIT_MODULUS = 5
# The log-odds are piecewise linear in each reading, with knots at these values.
UPPER_HINGE_KNOTS = {
    "temperature": (90, 100, 110, 120),
    "pressure": (140, 150, 160, 170),
}
LOWER_HINGE_KNOTS = {"temperature": (40,), "pressure": (100, 90, 80, 70, 40)}
NUM_HASHED_FEATURES = 2**12
REGULARIZATION = 0.002
MAX_ITERATIONS = 25


def fit_risk_model(labelled_events: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on events with a non-null `is_defective` label.

    Events with identical features and labels are aggregated into one weighted sample. Each optimizer
    iteration is a distributed pass over all samples.
    """
    spark = labelled_events.sparkSession
    samples = labelled_events.groupBy(
        *FEATURE_COLUMNS, col("is_defective").cast("double").alias("label")
    ).count()
    # One pseudo-observation per class keeps the fit defined when the data is empty or has a single class.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1 AS count"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    with Scratch(spark) as scratch:
        return estimator.fit(
            _with_features(
                scratch.keep(samples.unionByName(prior, allowMissingColumns=True))
            )
        )


def with_risk(events: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `risk`, the predicted defect probability. Supports null readings and unseen lines and stages."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(_with_features(events)).select(
        *events.columns, risk.alias("risk")
    )


def score_with_stored_model(events: DataFrame, model_path: str) -> DataFrame:
    """Add `risk` to new events using a model saved by `train_and_score`."""
    return with_risk(events, LogisticRegressionModel.load(model_path))


def train_and_score(events: DataFrame, model_path: str) -> DataFrame:
    """Train on 80% of the labelled events, save the model to a new directory, and score every event."""
    split = when(col("is_defective").isNull(), "unlabelled").when(
        col("event_id") % TEST_SPLIT_MODULUS == 0, "test"
    )
    deduplicated = events.select(
        "event_id", "is_defective", *FEATURE_COLUMNS
    ).distinct()
    dataset = deduplicated.withColumn("data_role", split.otherwise("train"))
    model = fit_risk_model(dataset.filter(col("data_role") == "train"))
    model.save(model_path)
    return with_risk(dataset, model).select(
        "event_id", "data_role", "is_defective", "risk"
    )


def _with_features(df: DataFrame) -> DataFrame:
    features = {}
    for name in UPPER_HINGE_KNOTS:
        reading, zero = nanvl(col(name), lit(None).cast("double")), lit(0.0)
        features[f"{name}_missing"] = reading.isNull().cast("double")
        features |= {
            f"{name}_above_{knot}": greatest(reading - knot, zero)
            for knot in UPPER_HINGE_KNOTS[name]
        }
        features |= {
            f"{name}_below_{knot}": greatest(knot - reading, zero)
            for knot in LOWER_HINGE_KNOTS[name]
        }
    hasher = FeatureHasher(
        inputCols=[*features, "line_number", "routing_stage"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(features))
