"""Readers for the term lists used to build a ``Dictionary``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.sources.datasets import Dataset
from cellworks.sources.text import read_lines


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read ``term`` and ``kind`` from a plain Parquet table or a dataset of learned terms."""
    dataset = Dataset(spark, path)
    terms = (
        dataset.read()
        if dataset.manifest()
        else spark.read.parquet(dataset.location.literal)
    )
    return terms.select("term", "kind")


def read_term_list(spark: SparkSession, path: str, kind: str = "word") -> DataFrame:
    """Read a text file with one term per line, the usual format for segmenter dictionaries."""
    return read_lines(spark, path).select(
        F.trim("line").alias("term"), F.lit(kind).alias("kind")
    )
