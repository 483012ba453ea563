"""Helpers for reading per-operator row counts from Spark SQL metrics."""

from contextlib import contextmanager


@contextmanager
def output_rows(spark, operator, counted="number of output rows"):
    """Yield a list that is filled on exit with the `counted` metric of each plan node with `operator` in its name."""
    store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in as_java(store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield counts
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(entry.partition(" -> ")[::2] for entry in metric_values)
        nodes = (
            node
            for node in as_java(store.planGraph(execution_id).allNodes())
            if operator in node.name()
        )
        for metric in (metric for node in nodes for metric in as_java(node.metrics())):
            if metric.name() == counted:
                counts.append(
                    int(
                        metric_values.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                )
