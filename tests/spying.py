"""Helpers for measuring the Spark jobs, result sizes, scans and shuffles of a function call."""

import pickle
import re
import uuid
from collections.abc import Callable

import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        func()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def measure_result_bytes(func: Callable[[], object]) -> int:
    """Return the total pickled size in bytes of the results that `func` collects to the driver."""
    sizes = []

    def instrument(action: Callable) -> Callable:
        def wrapper(*args):
            sizes.append(len(pickle.dumps(result := action(*args))))
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in [
            (RDD, "collect"),
            (SparkContext, "runJob"),
            (DataFrame, "collect"),
            (DataFrame, "toArrow"),
        ]:
            patch.setattr(cls, method_name, instrument(getattr(cls, method_name)))
        func()
    return sum(sizes)


def capture_parquet_scans(
    spark: SparkSession, func: Callable[[], object]
) -> list[tuple[str, int]]:
    """Return the description and output row count of each Parquet scan that `func` runs."""
    return _capture_plan_metrics(spark, func, "Scan parquet", "number of output rows")


def capture_shuffles(
    spark: SparkSession, func: Callable[[], object]
) -> list[tuple[str, int]]:
    """Return the description and number of records written for each shuffle in the queries that `func` runs."""
    return _capture_plan_metrics(spark, func, "Exchange", "shuffle records written")


def _capture_plan_metrics(
    spark: SparkSession,
    func: Callable[[], object],
    operator_prefix: str,
    metric_name: str,
) -> list[tuple[str, int]]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_last_execution_id()
    func()
    node_metrics = []
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString(" "),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(operator_prefix):
                (accumulator_id,) = [
                    m.accumulatorId()
                    for m in as_java(node.metrics())
                    if m.name() == metric_name
                ]
                node_metrics.append(
                    (
                        node.desc(),
                        int(
                            metric_values.get(str(accumulator_id), "0").replace(",", "")
                        ),
                    )
                )
    return node_metrics
