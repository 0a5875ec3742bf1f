"""Helpers for collecting a job's Spark stage metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle bytes written by its queries."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, job)
    )


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total input rows read by its queries, counting each scan separately."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, job))


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    tag = f"measured-{id(job)}"
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    previous_job_ids = set(jvm_sc.statusTracker().getJobIdsForTag(tag))
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = set(jvm_sc.statusTracker().getJobIdsForTag(tag)) - previous_job_ids
    assert job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
