"""Capture execution metrics and query plans for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def _iter_plan_nodes(plan: dict, down_to: tuple[str, ...] = ()) -> Iterator[dict]:
    yield plan
    if not plan["nodeName"].endswith(down_to):
        for child in plan["children"]:
            yield from _iter_plan_nodes(child, down_to)


@dataclass
class ExecutionMetrics:
    events: list[dict] = field(default_factory=list)

    @property
    def shuffled_bytes(self) -> int:
        tasks = [
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        ]
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    @property
    def most_rows(self) -> int:
        """Maximum number of rows output by a single operator."""
        accumulators = [
            acc
            for event in self.events
            for acc in event.get("Stage Info", {}).get("Accumulables", [])
        ]
        return max(
            int(acc["Value"])
            for acc in accumulators
            if acc["Name"] == "number of output rows"
        )

    @property
    def most_shuffled_rows(self) -> int:
        """Maximum number of shuffle records read by a single task."""
        tasks = [
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        ]
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    @property
    def sorted_to_write(self) -> bool:
        """Whether any write task sorted its rows by partition columns, excluding sorts for joins."""
        plans = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        write_nodes = [
            node
            for plan in plans
            for node in _iter_plan_nodes(plan)
            if node["nodeName"] == "WriteFiles"
        ]
        assert write_nodes, "Nothing was written"
        operators = [
            node["simpleString"]
            for write_node in write_nodes
            for node in _iter_plan_nodes(write_node, down_to=("Exchange", "Join"))
        ]
        return any(
            operator.startswith(("Sort [year#", "Sort [period#"))
            for operator in operators
        )

    def sorted_by(self, column: str) -> bool:
        """Return whether any plan sorts by the given column, including sorts for joins."""
        nodes = [
            node
            for event in self.events
            if "sparkPlanInfo" in event
            for node in _iter_plan_nodes(event["sparkPlanInfo"])
        ]
        return any(
            node["nodeName"] == "Sort" and f"{column}#" in node["simpleString"]
            for node in nodes
        )


@contextmanager
def recorded_work(spark: SparkSession, tmp_path: Path) -> Iterator[ExecutionMetrics]:
    """Record Spark events for the enclosed block. The yielded metrics are populated only after the block exits."""
    metrics = ExecutionMetrics()
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "work").open(encoding="utf-8") as log_file:
        metrics.events.extend(map(json.loads, log_file))
