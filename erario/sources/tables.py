"""Collections of named tables, used as the input and output of every layer."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from erario.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small tables don't leave the cluster idle.

    The threads inherit the caller's job group, tags and context variables. Exceptions propagate
    to the caller, and actions that have not started by then are cancelled.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without starting Python workers."""
    parsed_rows = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(inline(parsed_rows))
    # limit(0) lets the optimizer prune joins and unions with an empty DataFrame.
    return df if rows else df.limit(0)


class Tables(Mapping[str, DataFrame]):
    """A thread-safe mapping of names to DataFrames, each built lazily and at most once."""

    def __init__(
        self, spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
    ):
        self.spark = spark
        self._builders = dict(builders)
        self._locks = {name: threading.Lock() for name in builders}
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"There is no table {name}; found: {', '.join(self) or 'none'}"
            )
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def fetch(self, *names: str) -> list[DataFrame]:
        """Return the named tables, building them concurrently."""
        return run_concurrently(self.spark, self.__getitem__, names)

    def provide(self, name: str, df: DataFrame) -> None:
        """Override the DataFrame returned for ``name``, e.g. with a scan of its stored output."""
        with self._locks[name]:
            self._built[name] = df

    def only(self, names: Iterable[str]) -> Tables:
        """Select the named tables in the given order, skipping any that don't exist."""
        existing = [name for name in names if name in self]
        return Tables(
            self.spark, {name: partial(self.__getitem__, name) for name in existing}
        )

    def each(self, transform: Callable[[str, DataFrame], DataFrame]) -> Tables:
        """Return a new mapping that lazily applies ``transform(name, df)`` to each table."""

        def build(name: str) -> DataFrame:
            return transform(name, self[name])

        return Tables(self.spark, {name: partial(build, name) for name in self})


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily read each ``<name>.parquet`` file or subfolder as a table, with schema merging."""

    def read(entry: str) -> DataFrame:
        return spark.read.option("mergeSchema", True).parquet(f"{folder}/{entry}")

    entries = files.find_paths(spark, folder, "*.parquet")
    return Tables(
        spark, {name.removesuffix(".parquet"): partial(read, name) for name in entries}
    )
