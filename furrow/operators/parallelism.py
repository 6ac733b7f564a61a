"""Partitioning and job concurrency helpers for compute-heavy workloads with few rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from itertools import islice
from threading import Condition

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8
HEAVY_ROWS_PER_TASK = 50_000


class ResourceBudget:
    """A weighted semaphore for a resource shared by concurrent jobs, such as cluster memory."""

    def __init__(self) -> None:
        self._shares: list[float] = []
        self._changed = Condition()

    @contextmanager
    def take(self, share: float) -> Iterator[None]:
        """Block until ``share`` of the budget is free and hold it. A share above 1 runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._shares or sum(self._shares) + share <= 1
            )
            self._shares.append(share)
        try:
            yield
        finally:
            with self._changed:
                self._shares.remove(share)
                self._changed.notify_all()


def n_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def n_partitions(df: DataFrame) -> int:
    """Return the partition count of a stored or materialized DataFrame."""
    return df.select().rdd.getNumPartitions()


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Hash-partition narrow rows ahead of a step that is expensive or greatly expands them.

    Adaptive query execution would size partitions from the current data. This creates one
    partition per core instead, or more if many rows are expected.
    """
    n_tasks = max(n_cores(df.sparkSession), expected_rows // HEAVY_ROWS_PER_TASK)
    return df.repartition(n_tasks, *keys)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Submit each item's Spark jobs from a thread pool and yield the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap per item: each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield from (future.result() for future in futures)


def run_as_completed[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> Iterator[Result]:
    """Like :func:`run_concurrently`, but yield the results in completion order.

    After a failure, no new items start. In-flight results are yielded before the error is raised.
    """
    pending = iter(items)
    running = set[Future]()
    errors = []
    with ThreadPoolExecutor(max_workers) as pool:
        while True:
            for item in islice(pending, 0 if errors else max_workers - len(running)):
                running.add(pool.submit(inheritable_thread_target(spark)(job), item))
            if not running:
                break
            done, running = wait(running, return_when=FIRST_COMPLETED)
            errors += [future.exception() for future in done if future.exception()]
            yield from (future.result() for future in done if not future.exception())
    if errors:
        raise errors[0]
