"""Concurrent execution of Spark actions and per-step run metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")
Counts = dict[str, Any]

MAX_CONCURRENT_ACTIONS = 16

logger = logging.getLogger(__name__)


class BackgroundActions:
    """Run Spark actions in background threads. Exiting the `with` block waits for them and propagates failures."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def submit(self, action: Callable[[], Result]) -> Future[Result]:
        self._started.append(
            self._pool.submit(inheritable_thread_target(self._spark)(action))
        )
        return self._started[-1]

    def wait(self) -> None:
        """Block until all submitted actions have completed."""
        for future in self._started:
            future.result()

    def __enter__(self) -> BackgroundActions:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            self.wait()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with BackgroundActions(spark) as background:
        futures = {name: background.submit(action) for name, action in actions.items()}
    return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, items: Iterable[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run the same Spark action concurrently for all `items`."""
    return run_concurrently(spark, {item: partial(action, item) for item in items})


class RunLog:
    """Log each step's start time, end time and row counts, and record them in the run's commit `properties`."""

    def __init__(self, spark: SparkSession, properties: dict[str, Any]):
        self._spark = spark
        self._started_at = datetime.now(timezone.utc)
        self.steps: list[dict[str, Any]] = []
        properties["steps"] = self.steps

    @property
    def seconds(self) -> float:
        return (datetime.now(timezone.utc) - self._started_at).total_seconds()

    def step(self, name: str, actions: Mapping[str, Callable[[], Counts]]) -> None:
        """Run a step's actions concurrently, one per table, and record the row counts they return."""
        started_at = datetime.now(timezone.utc)
        logger.info("%s started", name)
        counts = run_concurrently(self._spark, actions)
        ended_at = datetime.now(timezone.utc)
        elapsed_seconds = (ended_at - started_at).total_seconds()
        logger.info("%s ended after %.1f s: %s", name, elapsed_seconds, counts)
        timings = {
            "started_at": started_at.isoformat(),
            "ended_at": ended_at.isoformat(),
            "seconds": elapsed_seconds,
        }
        self.steps.append({"step": name, **timings, "counts": counts})
