"""Observed metrics that Spark collects during a write, without running a separate job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

Result = TypeVar("Result")


def run_with_metrics(
    df: DataFrame, metrics: Sequence[str], action: Callable[[DataFrame], Result]
) -> tuple[Result, list]:
    """Run an action that consumes all rows, and return its result with SQL aggregates over them.

    The action must not shuffle. This keeps the aggregates in the job's final stage, where Spark
    counts each task once even if it is retried.
    """
    observation = Observation()
    result = action(
        df.observe(observation, expr(f"struct({', '.join(metrics)}) AS metrics"))
    )
    return result, list(observation.get["metrics"])


def run_with_row_count(
    df: DataFrame, action: Callable[[DataFrame], Result]
) -> tuple[Result, int]:
    """Like :func:`run_with_metrics`, but collect only the row count."""
    result, (row_count,) = run_with_metrics(df, ["count(*)"], action)
    return result, row_count


def compute_metrics(df: DataFrame, *metrics: str) -> list:
    """Compute SQL aggregates over all rows in a single job without a shuffle."""
    return run_with_metrics(
        df,
        metrics,
        lambda observed_df: observed_df.write.format("noop").mode("append").save(),
    )[1]
