"""Forward results to external systems through their Spark connectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Connector:
    """A Spark data source, such as `kafka` or `mongodb`, and its options.

    Delivery is at-least-once. Every row the jobs forward has a key that is stable across retries,
    so a consumer that upserts or deduplicates by key gets exactly-once results.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
