"""Streaming pattern detection on the trade feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from millrace.functions.times import shift_timestamp, window_start
from millrace.operators.keyed import null_safe_join
from millrace.operators.patterns import match_consecutive_rows
from millrace.plans.trading import patterns
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream

PERIOD_KEYS = ["symbol", "period"]


class PriceIncreaseJob(MicroBatchJob):
    """Incrementally detect price increases between consecutive trades of a symbol. Matches may overlap.

    Trades are stored by symbol and time period of length `within`. A trade only affects its own match
    and the next trade's, so however late it arrives, three periods are read and two matches written.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        within: timedelta = patterns.PRICE_RISE_WITHIN,
    ) -> None:
        super().__init__(spark, locations)
        self.within = within
        match_keys = ["symbol", "higher_time", "higher_offset"]
        self.matches = KeyedTable(
            spark, self.path("matches"), match_keys, "higher_time"
        )
        self._trades = KeyedTable(
            spark, self.path("trades"), [*PERIOD_KEYS, *patterns.TRADE_ORDER], "period"
        )

    def plan(self, open_stream: OpenStream) -> DataFrame:
        period = window_start("rowtime", self.within).alias("period")
        return open_stream("trades").select(
            "symbol", period, *patterns.PRICE_COLUMNS.values()
        )

    def process(self, batch: MicroBatch) -> None:
        self._trades.put(batch.rows, batch.id)
        candidate_trades = batch.keep(
            self._trades.lookup(self._periods(batch.rows, -1, 0, 1))
        )
        pairs = match_consecutive_rows(
            candidate_trades, ["symbol"], patterns.TRADE_ORDER, lit(True), overlap=True
        )
        pairs = batch.keep(
            null_safe_join(pairs, self._periods(batch.rows, 0, 1), PERIOD_KEYS, "semi")
        )
        increases = pairs.filter(patterns.is_price_increase(self.within))
        self.matches.replace(
            patterns.format_price_increases(pairs),
            patterns.format_price_increases(increases),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _periods(self, trades: DataFrame, *shifts: int) -> DataFrame:
        shifted_periods = array(
            *(shift_timestamp("period", shift * self.within) for shift in shifts)
        )
        return trades.select(
            "symbol", explode(shifted_periods).alias("period")
        ).distinct()
