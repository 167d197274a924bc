"""Inspect a job's physical plans and task metrics via the event log, including work before checkpoints and writes."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

# Matches Cartesian products, nested loop joins, scalar Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((?:\S+ (?:ASC|DESC)|specified)"


class RunMetrics:
    def __init__(self):
        self.events: list[dict] = []

    def found(self, pattern: str) -> set[str]:
        """Return the distinct matches of ``pattern`` across all physical plans."""
        return {
            match
            for event in self.events
            for match in re.findall(pattern, event.get("physicalPlanDescription", ""))
        }

    @property
    def written_rows(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self._tasks())

    @property
    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks()
        )

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def _tasks(self) -> list[dict]:
        return [
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        ]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[RunMetrics]:
    """Record Spark events within the block. The yielded metrics are only populated once the block exits."""
    metrics = RunMetrics()
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener_class = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")
        listener = listener_class(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        metrics.events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )


@contextmanager
def settings(spark: SparkSession, chosen: dict[str, str]) -> Iterator[None]:
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)
