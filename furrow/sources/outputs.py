"""Manage the output directory for a job's tables, files and reports."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furrow.sources import files
from furrow.sources.delimited import write_csv
from furrow.sources.scratch import new_scratch_dir
from furrow.sources.tables import INPUT_NAMES, write_table

log = logging.getLogger(__name__)


class Outputs:
    """Named job outputs under ``out_dir``, which defaults to a new shared scratch directory.

    A job overwrites only the outputs it names. Paths that overlap an input table in ``data_dir``
    are rejected.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, data_dir: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, out_dir or new_scratch_dir(spark))
        self.data_dir = data_dir and files.qualify_path(spark, data_dir)

    def path(self, name: str) -> str:
        """Return the path of the named output; raise if it overlaps an input table."""
        path = files.join(self.root, name)
        for input_name in INPUT_NAMES if self.data_dir else ():
            input_path = files.join(self.data_dir, input_name)
            if f"{input_path}/".startswith(f"{path}/") or path.startswith(
                f"{input_path}/"
            ):
                raise ValueError(
                    f"The output {path} overlaps the input in {self.data_dir}"
                )
        return path

    def folder(self, name: str) -> "Outputs":
        """Return an ``Outputs`` rooted at the named subdirectory."""
        return Outputs(self.spark, self.path(name), self.data_dir)

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return files.exists(self.spark, self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, overwriting any previous output, and read it back."""
        path = self.path(name)
        write_table(df, path, partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(df.columns) if partition_by else stored_df

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with headers, overwriting any previous output."""
        write_csv(df, self.path(name))

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's summary metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def claim(self, **settings: Any) -> None:
        """Record a restartable job's settings, so a run with different ones cannot resume here."""
        settings = json.loads(json.dumps(settings, default=str))
        if (saved_settings := self.claimed_settings()) is None:
            files.write_json_atomic(self.spark, self.path("settings.json"), settings)
        elif saved_settings != settings:
            raise ValueError(
                f"{self.root} belongs to a run with {saved_settings}, not {settings}"
            )

    def claimed_settings(self) -> dict | None:
        """Return the settings recorded by :meth:`claim`, if any."""
        if not self.has("settings.json"):
            return None
        return files.read_json(self.spark, self.path("settings.json"))

    def stage(self, name: str, write: Callable[[str], object]) -> str:
        """Call ``write`` with the output path unless the stage already finished; return the path.

        The completion marker is written last, so a partially written stage is rerun.
        """
        marker = f"finished/{name}.json"
        if self.has(marker):
            log.info("Stage %s is already finished", name)
        else:
            write(self.path(name))
            files.write_json_atomic(self.spark, self.path(marker), {"stage": name})
        return self.path(name)

    def table_stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Run a :meth:`stage` that writes a Parquet table, and read the table back."""
        return self.spark.read.parquet(
            self.stage(name, lambda path: write_table(build(), path))
        )
