"""Scan and shuffle row counts from Spark's stage metrics."""

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ExecutionMetrics:
    rows_scanned: int = 0
    rows_shuffled: int = 0


@contextmanager
def costs_of(spark):
    """Collect metrics for all stages run inside the block. The yielded object is populated on exit."""
    metrics = ExecutionMetrics()
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_scanned += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
