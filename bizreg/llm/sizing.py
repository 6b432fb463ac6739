"""How many tasks a step should have, from Spark's own size estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Most tasks of one step; also what an input of unknown size gets.
MOST_TASKS = 100_000


def tasks_for(df: DataFrame, task_bytes: int) -> int:
    """Tasks that get about ``task_bytes`` each, and at least the session's
    number of shuffle partitions, so that the step grows with its input."""
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(MOST_TASKS, -(-estimate // task_bytes)))
