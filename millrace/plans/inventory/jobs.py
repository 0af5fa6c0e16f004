"""Streaming jobs that ingest inventory CDC events into the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    json_object_keys,
    lit,
    lower,
    map_filter,
)

from millrace.plans.inventory.stock import (
    LOW_STOCK_THRESHOLD,
    PRODUCTS,
    build_low_stock_alerts,
)
from millrace.session import run_concurrently
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.lake import LakeTable
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream
from millrace.streaming.mirror import TableMirror

ALERT_BUCKETS = 3
INITIAL_PRODUCT_FIELDS = ("product_id", "product_name", "quantity")
# Limit column names to those valid in every catalog, and the column count to a practical maximum.
COLUMN_NAME_PATTERN = r"\A[A-Za-z][A-Za-z0-9_]{0,127}\z"
MAX_COLUMNS = 500
OTHER_FIELDS_COLUMN = "other_fields"


class _ProductFeedJob(MicroBatchJob):
    def plan(self, open_stream: OpenStream) -> DataFrame:
        return PRODUCTS.entries(open_stream("shop_changes")).drop("before_json")


class LowStockLakeJob(_ProductFeedJob):
    """Append low-stock alerts to a bucketed table and mirror them to a lake table."""

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        table_name: str = "low_stock_alerts",
        threshold: int = LOW_STOCK_THRESHOLD,
        buckets: int = ALERT_BUCKETS,
    ) -> None:
        super().__init__(spark, locations)
        self.below = threshold
        self.alerts = FolderTable(
            spark, self.path("alerts"), buckets=("product_id", buckets)
        )
        self.lake = LakeTable(spark, self.path("lake"), table_name)

    def process(self, batch: MicroBatch) -> None:
        alerts = batch.keep(build_low_stock_alerts(batch.rows, self.below))
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(alerts, batch.id),
            lambda: self.lake.append(alerts, batch.id),
        )

    def result(self) -> DataFrame:
        return self.lake.by_name()


class ProductMirrorJob(_ProductFeedJob):
    """Replicate the product table by applying CDC inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        source_table = PRODUCTS.only("product_name", "quantity", "warehouse")
        self.products = TableMirror(spark, self.path("products"), source_table)

    def process(self, batch: MicroBatch) -> None:
        self.products.apply(batch.rows, batch)

    def result(self) -> DataFrame:
        renamed = self.products.read().withColumnsRenamed(
            {"row_key": "product_id", "rowtime": "updated_at"}
        )
        return renamed.select(*PRODUCTS.fields, "log_pos", "updated_at")


class ProductImageLakeJob(_ProductFeedJob):
    """Append deduplicated product after-images to a lake table, with schema evolution.

    A new field uses its declared type if it has one, and is stored as a string otherwise. No field is
    dropped: it goes into the `other_fields` map column if its name is not a valid column name, differs
    from another column only in case, or arrives after the table has reached the column limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        table_name: str = "product_images",
    ) -> None:
        super().__init__(spark, locations)
        self.lake = LakeTable(spark, self.path("lake"), table_name)

    def process(self, batch: MicroBatch) -> None:
        decoded = PRODUCTS.decode(batch.rows).filter("well_formed")
        images = batch.keep(
            decoded.select("log_pos", "op", "after_json", *PRODUCTS.fields).distinct()
        )
        json_keys = batch.keep(
            images.select(
                explode(json_object_keys("after_json")).alias("name")
            ).distinct()
        )
        column_names = self._column_fields(json_keys)
        image = col("image")
        columns = [
            col(name) if name in PRODUCTS.fields else image[name].alias(name)
            for name in column_names
        ]
        if not json_keys.filter(~col("name").isin(column_names)).isEmpty():
            columns.append(
                map_filter(image, lambda key, value: ~key.isin(column_names)).alias(
                    OTHER_FIELDS_COLUMN
                )
            )
        parsed = self._unseen(images).withColumn(
            "image", from_json("after_json", "map<string, string>")
        )
        self.lake.append(parsed.select("log_pos", "op", *columns), batch.id)

    def result(self) -> DataFrame:
        """Return the declared columns from the lake table, with nulls for any not yet in its schema."""
        lake_df = self.lake.by_name()
        nulls = {
            name: lit(None).cast(dtype)
            for name, dtype in PRODUCTS.fields.items()
            if name not in lake_df.columns
        }
        return lake_df.withColumns(nulls).select("log_pos", "op", *PRODUCTS.fields)

    def _column_fields(self, json_keys: DataFrame) -> list[str]:
        """Return the existing field columns plus the batch's `json_keys` to add to the schema."""
        reserved = ("log_pos", "op", OTHER_FIELDS_COLUMN)
        table_columns = (
            self.lake.by_name().columns
            if self.lake.exists()
            else INITIAL_PRODUCT_FIELDS
        )
        existing = [column for column in table_columns if column not in reserved]
        name = col("name")
        used_names = [
            column.lower() for column in (*reserved, *existing, *PRODUCTS.fields)
        ]
        is_declared = name.isin(
            [field for field in PRODUCTS.fields if field not in existing]
        )
        eligible = json_keys.filter(
            is_declared
            | (name.rlike(COLUMN_NAME_PATTERN) & ~lower(name).isin(used_names))
        )
        deduplicated = (
            eligible.groupBy(lower(name))
            .agg(F.min(name).alias("name"))
            .orderBy(~is_declared, name)
        )
        candidates = [row["name"] for row in deduplicated.take(MAX_COLUMNS)]
        free_slots = MAX_COLUMNS - len(existing)
        return existing + [
            field
            for i, field in enumerate(candidates)
            if i < free_slots or field in PRODUCTS.fields
        ]

    def _unseen(self, images: DataFrame) -> DataFrame:
        """Deduplicate against earlier batches, skipping row groups outside this batch's `log_pos` range."""
        if not self.lake.exists():
            return images
        min_pos, max_pos = images.agg(F.min("log_pos"), F.max("log_pos")).first()
        existing = self.lake.by_name().filter(col("log_pos").between(min_pos, max_pos))
        return images.join(existing.select("log_pos"), "log_pos", "anti")
