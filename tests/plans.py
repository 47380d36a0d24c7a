"""Helpers for inspecting Spark's executed physical plans."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

# The JVM never JIT-compiles larger methods, which makes a stage several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def get_executed_plan(df: DataFrame) -> str:
    """Return the executed plan, which is the final AQE plan once the DataFrame is collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def run_and_get_plan(df: DataFrame) -> str:
    """Collect the DataFrame and return its executed plan."""
    df.toArrow()
    return get_executed_plan(df)


def get_metric_values(df: DataFrame, metric_name: str) -> list[int]:
    """Return a SQL metric's values from the plan of a collected or checkpointed DataFrame."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return values


def get_explain_output(df: DataFrame, mode: str) -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans in the plan that are upstream of a shuffle."""
    scans, ancestors = [], []
    for indent, node in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
        ancestors = [
            (depth, parent) for depth, parent in ancestors if depth < len(indent)
        ]
        if "FileScan" in node and any(
            parent.startswith("Exchange") for _, parent in ancestors
        ):
            scans.append(node)
        ancestors.append((len(indent), node))
    return scans


@contextmanager
def watching_stored_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect`` with the plan of each DataFrame before it is checkpointed or written."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def intercept(method):
        def wrapper(df, *args):
            inspect(get_executed_plan(df))
            return method(df, *args)

        return wrapper

    with patch.multiple(
        DataFrame, checkpoint=intercept(checkpoint), write=property(intercept(write))
    ):
        yield
