"""Helpers that use the Spark event log to count rows read, shuffled and written."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def _capture_event_log(spark, folder):
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(Path(folder).as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated with per-task Spark metrics on exit."""
    tasks = []
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, log_dir):
            yield tasks
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                tasks.append(metrics)


@contextmanager
def counting_rows(spark):
    """Yield a counter populated with `read`, `shuffled` and `written` row counts on exit."""
    row_counts = Counter()
    with task_metrics(spark) as tasks:
        yield row_counts
    for metrics in tasks:
        row_counts.update(
            read=metrics["Input Metrics"]["Records Read"],
            shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            written=metrics["Output Metrics"]["Records Written"],
        )
