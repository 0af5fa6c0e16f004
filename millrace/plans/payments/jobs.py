"""Streaming jobs over the payment feed. No job drops late payments or depends on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, explode, lit, when
from pyspark.sql.types import StructType

from millrace.operators.keyed import null_safe_join, latest_by_key
from millrace.operators.ordering import include_current_row
from millrace.plans.payments import fraud
from millrace.plans.payments.leads import LeadThresholds, find_upsell_leads
from millrace.plans.payments.ledger import (
    LEDGER_INPUT_COLUMNS,
    to_ledger_rows,
    newest_windows,
    compute_window_totals,
)
from millrace.session import run_concurrently
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.lake import KeyedLakeView
from millrace.sources.framed_json import try_decode_payload
from millrace.sources.schemas import PAYMENTS
from millrace.streaming.history import RunningHistory
from millrace.streaming.job import (
    JobLocations,
    MeteredJob,
    MicroBatch,
    MicroBatchJob,
    OpenStream,
)
from millrace.streaming.offsets import MESSAGE_KEYS, OffsetTracker
from millrace.workspace import Scratch

ALERT_KEYS = ["transaction_id", "alert_type"]
ALERT_ORDER = ["alert_timestamp", *ALERT_KEYS]


def get_ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest window totals per account, which ledger jobs write to their `ledger` output."""
    return KeyedTable(spark, path, ["account_no"])


class _LiveLedgerJob(MicroBatchJob):
    """Base job that maintains each account's latest window. That table, one row per account, is the only state."""

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        self.ledger = get_ledger_table(spark, self.path("ledger"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("payments").select(*LEDGER_INPUT_COLUMNS)

    def update_ledger(self, batch: MicroBatch) -> DataFrame:
        """Merge a micro-batch into the ledger and return the rows for the affected accounts."""
        self.ledger.merge(
            batch.keep(compute_window_totals(batch.rows, newest_only=True)),
            newest_windows,
            batch.id,
        )
        return to_ledger_rows(self.ledger.written_by(batch.id))


class PaymentLedgerJob(_LiveLedgerJob):
    """Maintain each account's latest five-minute ledger row and upsert it into a lake table."""

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        table_name: str = "account_ledger",
    ) -> None:
        super().__init__(spark, locations)
        self.lake = KeyedLakeView(
            spark, self.path("lake"), table_name, self.ledger.keys
        )

    def process(self, batch: MicroBatch) -> None:
        self.lake.upsert(self.update_ledger(batch), batch.id)

    def result(self) -> DataFrame:
        return self.lake.by_name()


class UpsellLeadJob(_LiveLedgerJob):
    """Maintain each account's current sales lead, and retract it when a newer window meets no threshold."""

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        thresholds: LeadThresholds = LeadThresholds(),
    ) -> None:
        super().__init__(spark, locations)
        self.thresholds = thresholds
        self.leads = KeyedTable(spark, self.path("leads"), ["account_no"])

    def process(self, batch: MicroBatch) -> None:
        updated_rows = self.update_ledger(batch)
        self.leads.replace(
            updated_rows, find_upsell_leads(updated_rows, self.thresholds), batch.id
        )

    def result(self) -> DataFrame:
        return self.leads.read()


class LedgerLookupJob(MeteredJob):
    """Look up each profile change's accounts in a stored ledger, reading about one page per account.

    `ledger` is the path to the `ledger` output of a ledger job, which may still be running. Each request
    is processed once, against the ledger's state at that time. Missing accounts have `found` set to false.
    """

    def __init__(
        self, spark: SparkSession, locations: JobLocations, ledger: str
    ) -> None:
        super().__init__(spark, locations, ledger)
        self.ledger = get_ledger_table(spark, ledger)
        self.answers = FolderTable(spark, self.path("answers"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        account = explode(
            array_distinct(array_compact("after_row.associated_accounts"))
        ).alias("account_no")
        return open_stream("profile_changes").select(
            col("msg_offset").alias("request_id"), account
        )

    def process(self, batch: MicroBatch) -> None:
        requests = batch.keep(batch.rows)
        matched = to_ledger_rows(self.ledger.lookup(requests)).select(
            lit(True).alias("found"), "*"
        )
        self.answers.append(
            null_safe_join(requests, matched, self.ledger.keys, "left").fillna(
                {"found": False}
            ),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class FraudAlertJob(MicroBatchJob):
    """Raise travel, device and amount alerts as payments arrive, and maintain each user's latest alert.

    A late payment changes the history of the user's subsequent payments, so their alerts are
    recomputed and any that no longer apply are retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        rules: fraud.FraudRules = fraud.FraudRules(),
    ) -> None:
        super().__init__(spark, locations)
        self.rules = rules
        self.history = RunningHistory(
            spark,
            self.path("history"),
            fraud.USER,
            fraud.PAYMENT_ORDER,
            fraud.with_user_state,
            include_current_row(fraud.user_state_measures()),
        )
        self.alerts = KeyedTable(
            spark, self.path("alerts"), [*fraud.USER, *ALERT_KEYS], "alert_timestamp"
        )
        self.latest_alerts = KeyedTable(spark, self.path("latest_alerts"), fraud.USER)

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return fraud.select_rule_inputs(open_stream("payments"))

    def process(self, batch: MicroBatch) -> None:
        self.history.advance(
            batch.keep(batch.rows.distinct()),
            batch,
            lambda payments: self._alert(payments, batch),
        )

    def result(self) -> DataFrame:
        """Return all alerts, with `is_latest` marking each user's entry in `latest_alerts`."""
        latest = self.latest_alerts.read().select(
            *ALERT_KEYS, lit(True).alias("is_latest")
        )
        return (
            self.alerts.read()
            .join(latest, ALERT_KEYS, "left")
            .fillna({"is_latest": False})
        )

    def _alert(self, payments: DataFrame, batch: MicroBatch) -> None:
        alerts = batch.keep(fraud.evaluate_rules(payments, self.rules))
        possible_alerts = payments.select(
            "user_id",
            "transaction_id",
            explode(lit(list(fraud.REASON_TEMPLATES))).alias("alert_type"),
            col("rowtime").alias("alert_timestamp"),
        )
        self.alerts.replace(possible_alerts, alerts, batch.id)
        self._update_latest(payments, alerts, batch)

    def _update_latest(
        self, payments: DataFrame, alerts: DataFrame, batch: MicroBatch
    ) -> None:
        # Evaluation runs through each user's most recent payment, so any alerts it raises include the latest.
        # Older alerts only need to be looked up for users whose latest alert was retracted.
        users = alerts.select("user_id")
        candidates = alerts
        if self.latest_alerts.exists():
            reevaluated = self.latest_alerts.lookup(payments).join(
                payments, "transaction_id", "semi"
            )
            retracted_users = batch.keep(
                reevaluated.select("user_id").join(users.distinct(), "user_id", "anti")
            )
            if not retracted_users.isEmpty():
                users = users.union(retracted_users)
                candidates = alerts.unionByName(self.alerts.lookup(retracted_users))
        self.latest_alerts.replace(
            users, latest_by_key(candidates, fraud.USER, ALERT_ORDER), batch.id
        )


class PaymentTopicJob(MicroBatchJob):
    """Load the raw payment topic into a table, quarantining payloads that fail to decode.

    Messages are identified by partition and offset. Redeliveries are deduplicated against the
    offset ranges already loaded, so both outputs are append-only.
    """

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        self.payments = FolderTable(spark, self.path("payments"))
        self.quarantine = FolderTable(spark, self.path("quarantine"))
        self.offsets = OffsetTracker(spark, self.path("offsets"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("payment_topic")

    def process(self, batch: MicroBatch) -> None:
        payload_schema = StructType(
            [field for field in PAYMENTS if field.name != "rowtime"]
        )
        decoded = {
            "msg_key": col("msg_key").cast("string"),
            "payment": try_decode_payload(col("payload"), payload_schema),
        }
        affected_ranges = self.offsets.touched_by(batch.rows, batch)
        is_malformed = col("is_broken")
        messages = self.offsets.unseen(batch.rows, batch, affected_ranges).withColumns(
            decoded
        )
        messages = messages.withColumn("is_broken", col("payment").isNull())
        with Scratch(self.spark) as scratch:
            staged = scratch.keep_split(
                messages.withColumn("payload", when(is_malformed, col("payload"))),
                "is_broken",
            )
            payments = staged.filter(~is_malformed).select(
                *MESSAGE_KEYS, "msg_key", "payment.*", "rowtime"
            )
            run_concurrently(
                self.spark,
                lambda: self.payments.append(payments, batch.id),
                lambda: self.quarantine.append(
                    staged.filter(is_malformed).drop("payment", "is_broken"), batch.id
                ),
                lambda: self.offsets.record(staged, batch, affected_ranges),
            )

    def result(self) -> DataFrame:
        """Return every message with its status, plus the main payment fields for loaded messages."""
        message_columns = (*MESSAGE_KEYS, "msg_key", "rowtime")
        payment_columns = (
            "transaction_id",
            "payer_account_no",
            "payee_account_no",
            "amount",
            "address.country",
        )
        loaded = self.payments.read().select(
            *message_columns, lit("loaded").alias("status"), *payment_columns
        )
        quarantined = self.quarantine.read().select(
            *message_columns, lit("quarantined").alias("status")
        )
        return loaded.unionByName(quarantined, allowMissingColumns=True)
