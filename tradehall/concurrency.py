"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on every item concurrently, so small jobs can use cores that large ones leave idle."""
    return map_with_dependencies(
        spark, lambda item, _: action(item), dict.fromkeys(items, ())
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return list(
        map_concurrently(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )


def map_with_dependencies(
    spark: SparkSession,
    action: Callable[[Item, dict[Item, Result]], Result],
    dependencies: Mapping[Item, Iterable[Item]],
) -> dict[Item, Result]:
    """Run `action` on every item concurrently, passing it the results of the item's dependencies.

    Only dependencies that appear earlier in the mapping are used. Jobs inherit the caller's job
    group, and all of them finish before the first failure is raised.
    """

    def run(item: Item, upstream_futures: dict[Item, Future]) -> Result:
        return action(
            item, {dep: future.result() for dep, future in upstream_futures.items()}
        )

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item, item_deps in dependencies.items():
            upstream_futures = {
                dep: futures[dep] for dep in item_deps if dep in futures
            }
            run_in_job_group = inheritable_thread_target(spark)(run)
            futures[item] = pool.submit(
                copy_context().run, run_in_job_group, item, upstream_futures
            )
    return {item: future.result() for item, future in futures.items()}
