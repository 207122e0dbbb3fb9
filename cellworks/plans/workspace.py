"""Intermediate tables scoped to a single operator run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

from cellworks.plans.scratch import ensure_checkpoint_dir
from cellworks.plans.settings import using_defaults
from cellworks.plans.sizing import (
    BROADCAST_LIMIT_SETTING,
    SizedFrame,
    save_with_metrics,
)
from cellworks.sources.filesystem import Location

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A private checkpoint subdirectory whose tables truncate lineage and survive executor loss."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._numbers = count()

    def new_folder(self) -> Location:
        return self._folder / f"step-{next(self._numbers)}"

    def save(self, df: DataFrame, **metrics: Column) -> SizedFrame:
        """Write ``df`` as Parquet, collect its metrics, and clean up its shuffle files."""
        return save_with_metrics(df, self._write, metrics)

    def _write(self, df: DataFrame) -> DataFrame:
        spark, folder = df.sparkSession, self.new_folder()
        with using_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(str(folder))
        return spark.read.schema(df.schema).parquet(folder.literal)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Checkpoint any result that must outlive it."""
    with Location(spark, ensure_checkpoint_dir(spark)).workbench() as folder:
        yield Workspace(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a ``scratch_tables`` workspace with ``reduced_broadcast_limit`` applied."""
    with scratch_tables(spark) as tables, reduced_broadcast_limit(spark):
        yield tables


def reduced_broadcast_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the default broadcast limit to Spark's threshold, for tables that scale with input."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return using_defaults(spark, {BROADCAST_LIMIT_SETTING: str(threshold)})
