"""One-step-ahead prediction intervals computed from running sums, for anomaly detection.

Both models need only a few aggregates of a series' prior values, so the state per series has a
fixed size, and batch queries and streaming jobs produce the same interval.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, struct, try_divide, when


@dataclass(frozen=True)
class AnomalyDetector:
    """Flags values that fall outside their prediction interval.

    `resolution` is the smallest increment of the values, such as a cent or one passenger. The interval is
    widened by half of it on each side, so that rounding errors in a constant series are not flagged.
    """

    confidence: float
    min_history: int
    resolution: float

    def score(
        self, df: DataFrame, value: Column, count: Column, forecast: Column
    ) -> DataFrame:
        """Add `earlier_count`, `lower_bound`, `upper_bound` and `is_anomaly`.

        The last three are null while there are fewer than `min_history` prior values.
        """
        expected = col("_forecast.expected")
        stddev = col("_forecast.spread")
        multiplier = student_quantile((1 + self.confidence) / 2, count - 1) * sqrt(
            1 + 1 / count
        )
        margin = when(
            count >= self.min_history, multiplier * stddev + self.resolution / 2
        )
        return (
            df.withColumns({"earlier_count": count, "_forecast": forecast})
            .withColumns(
                {"lower_bound": expected - margin, "upper_bound": expected + margin}
            )
            .withColumn(
                "is_anomaly", ~value.between(col("lower_bound"), col("upper_bound"))
            )
            .drop("_forecast")
        )


def level_forecast(count: Column, total: Column, sum_squares: Column) -> Column:
    """Forecast independent values around a constant level using their mean and sample standard deviation."""
    mean, sum_sq_dev = _mean_and_squared_deviations(count, total, sum_squares)
    return _build_forecast_struct(mean, try_divide(sum_sq_dev, count - 1))


def autoregressive_forecast(
    count: Column,
    total: Column,
    sum_squares: Column,
    sum_lag_products: Column,
    first: Column,
    last: Column,
) -> Column:
    """Forecast with an AR(1) model fitted by the Yule-Walker equations.

    `sum_lag_products` is the sum of each value times its predecessor. The fitted coefficient always lies
    between -1 and 1, so the forecast stays close to the data even with a short history.
    """
    mean, sum_sq_dev = _mean_and_squared_deviations(count, total, sum_squares)
    autocov_sum = sum_lag_products - mean * (total - first - last + mean)
    ar_coefficient = when(
        sum_sq_dev > F.abs(autocov_sum), autocov_sum / sum_sq_dev
    ).otherwise(0.0)
    variance = try_divide(sum_sq_dev * (1 - F.pow(ar_coefficient, 2)), count - 1)
    return _build_forecast_struct(mean + ar_coefficient * (last - mean), variance)


def student_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate a quantile of Student's t, accurate to 0.1% for four or more degrees of freedom.

    Uses series 26.7.5 from Abramowitz and Stegun, Handbook of Mathematical Functions.
    """
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    correction = lit(0.0)
    for term in reversed(terms):
        correction = try_divide(correction + term, degrees_of_freedom)
    return correction + z


def _mean_and_squared_deviations(
    count: Column, total: Column, sum_squares: Column
) -> tuple[Column, Column]:
    mean = try_divide(total, count)
    return mean, greatest(sum_squares - total * mean, lit(0.0))


def _build_forecast_struct(expected: Column, variance: Column) -> Column:
    return struct(expected.alias("expected"), sqrt(variance).alias("spread"))
