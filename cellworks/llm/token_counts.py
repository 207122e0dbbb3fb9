"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

A delta is a row of additive metrics: positive for an insert, negative for a delete, and one of
each for an update. The cost of a batch scales with its changes; the corpus is never recounted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.llm.batches import Batches, share, slice_batches, text_or_empty
from cellworks.llm.codec import BpeCodec
from cellworks.plans.sizing import ensure_parallelism
from cellworks.sources.datasets import Dataset

GROUP = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return ``(doc_id, source, lang, n_bytes, n_tokens, tokenizer)`` for each row of ``docs``.

    Texts are never truncated, and null text is treated as empty. Duplicate rows are each counted.
    Nulls in the other columns are preserved, and extra columns are ignored.
    """
    shared_codec = share(docs.sparkSession, codec)
    text = text_or_empty()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text,
    )

    def add_token_counts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            _, offsets = shared_codec.value.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    schema = (
        "doc_id BIGINT, source STRING, lang STRING, n_bytes BIGINT, n_tokens BIGINT"
    )
    return (
        ensure_parallelism(texts)
        .mapInArrow(add_token_counts, schema)
        .withColumn("tokenizer", F.lit(codec.version))
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the counts of new documents. Null metrics count as zero."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace ``before`` with ``after``, even if a document changes group."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Persisted token totals and the id of the last batch they include.

    Both are published atomically. A failed batch has no effect and a replayed batch is ignored,
    so ``commit`` can be used as an idempotent ``foreachBatch`` sink.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = Dataset(spark, path)

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        manifest = self._stored.manifest()
        return manifest.settings["batch"] if manifest else -1

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply ``deltas`` to the totals and return whether the batch was new.

        Null is a valid source, language or version. Groups whose metrics all reach zero are
        dropped. An empty batch only advances the batch id.

        Raises:
            ValueError: an earlier batch is missing. Batch ids are consecutive from 0.
            FileExistsError: another writer committed a batch concurrently.
        """
        manifest = self._stored.manifest_for_write()
        expected_id = manifest.settings["batch"] + 1 if manifest else 0
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ValueError(
                f"Batch {expected_id} must be committed before batch {batch_id}"
            )
        metrics_df = deltas.select(*GROUP, *METRIC_COLUMNS)
        if manifest:
            metrics_df = metrics_df.unionByName(
                self._stored.read_parts(manifest, list(manifest.parts))
            )
        totals = (
            metrics_df.groupBy(*GROUP)
            .agg(*(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS))
            .where(F.greatest(*map(F.abs, METRIC_COLUMNS)) > 0)
        )
        parts = self._stored.write_part(totals)
        self._stored.publish(manifest, totals.schema, parts, {"batch": batch_id})
        return True

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_docs, n_tokens, n_bytes)`` as of the last batch."""
        return self._stored.read()

    def report(self) -> DataFrame:
        """Return the totals with subtotals; ``level`` identifies each row's grouping set."""
        levels = F.array(*map(F.lit, ("source and lang", "source", "lang", "all")))
        level = levels[F.grouping("source").cast("int") * 2 + F.grouping("lang")]
        grouping_sets = [
            GROUP,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(
                level.alias("level"),
                *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS),
            )
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics_df = counts.select(*GROUP, F.lit(1).alias("n_docs"), "n_tokens", "n_bytes")
    return metrics_df.withColumns(
        {
            metric: sign * F.coalesce(metric, F.lit(0)).cast("long")
            for metric in METRIC_COLUMNS
        }
    )
