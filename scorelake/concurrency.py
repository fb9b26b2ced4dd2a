"""Run independent Spark actions concurrently to make use of idle executor cores."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def ahead[Key](
    spark: SparkSession, actions: Mapping[Key, Callable[[], Any]]
) -> Iterator[dict[Key, Future]]:
    """Start actions in background threads, yield their futures and wait for them all on exit.

    The threads inherit the caller's job group, so cancelling the group cancels every action.
    """
    # Each thread needs its own copy of the local properties, which also link a job to its query.
    targets = {
        key: inheritable_thread_target(spark)(action) for key, action in actions.items()
    }
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield {key: pool.submit(target) for key, target in targets.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions to completion and return their results.

    If any fail, raise the first error in argument order.
    """
    with ahead(spark, dict(enumerate(actions))) as futures:
        return [future.result() for future in futures.values()]
