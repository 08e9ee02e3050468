"""Measure the cost of an action using Spark's task metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows read from files across all stages."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written across all stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    # In long sessions Spark evicts skipped stages first. They ran no tasks, so can be ignored.
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, jvm_context.dagScheduler().nextStageId()),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
