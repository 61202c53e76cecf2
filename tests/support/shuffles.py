"""Collect shuffle write metrics from the Spark session's status tracker."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle records and bytes written by its jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
