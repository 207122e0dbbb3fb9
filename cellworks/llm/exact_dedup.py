"""Exact deduplication of a stream of Parquet files, using only DataFrame operations.

Keyed state in RocksDB, which never expires, holds one anchor per digest: the id of the first
document with that digest and a locator (file and row) for its text. When a digest repeats, both
texts are fetched by locator and compared in full. The digest only identifies candidates, so a
hash collision never merges two different texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellworks.llm.row_masks import prefilter_by_keys
from cellworks.plans.joins import lookup_join
from cellworks.plans.scratch import new_scratch_path
from cellworks.plans.settings import using_defaults, overriding
from cellworks.plans.sizing import SizedFrame, checkpoint_sized
from cellworks.plans.workspace import Workspace, reduced_broadcast_limit, workspace
from cellworks.sources.datasets import COMPRESSION, Dataset
from cellworks.sources.filesystem import Location
from cellworks.streaming.runner import StreamRun, stream_parquet

LOCATOR_COLUMNS = ["file", "row"]
_INPUT_SCHEMA = "doc_id BIGINT, text STRING"
_LEDGER_SCHEMA = "doc_id BIGINT, digest STRING, file STRING, row BIGINT, variant STRING"

# Each open state store partition reserves local disk, which is wasted unless another batch follows.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, and replace null with an empty string."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.when(is_ascii, F.lower(text)).otherwise(translated), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class StreamingDeduplicator:
    """Groups the ``(doc_id, text)`` documents arriving at ``input_path`` by identical text.

    ``input_path`` is a Parquet file or directory; its files must not be moved or modified.
    State and a ledger of all documents are stored under ``path``. A job restarted with the same
    path resumes from its checkpoint, and a replayed batch is recorded only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        path: str,
        normalise: Callable[[Column], Column] = fold_case,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self._inbox = Location(spark, input_path)
        self._progress_path = f"{path}/progress"
        self._ledger_path = f"{path}/ledger"
        self._text = normalise(F.col("text")).alias("text")
        self._digest = digest(normalise(F.col("text"))).cast("string").alias("digest")

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process all available files; with an ``interval`` such as ``"1 minute"``, keep polling."""
        ledger = Dataset(self.spark, self._ledger_path)
        if ledger.manifest_for_write() is None:
            ledger.publish(None, StructType.fromDDL(_LEDGER_SCHEMA), {}, {"batch": -1})
        # The file stream source accepts a single file only as a glob pattern.
        source_df = stream_parquet(
            self.spark, self._inbox.pattern, _INPUT_SCHEMA, files_per_batch
        )
        incoming_df = source_df.select("doc_id", self._digest, *_locator_columns())
        first_seen = F.min(F.struct("batch_time", "doc_id", *LOCATOR_COLUMNS))
        matched_anchors_df = (
            incoming_df.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen.alias("anchor"), F.count("*").alias("seen"))
            .where(F.col("seen") > 1)
            .select("anchor.doc_id", "digest", "anchor.file", "anchor.row")
        )
        combined_df = incoming_df.withColumn("is_anchor", F.lit(False)).unionByName(
            matched_anchors_df.withColumn("is_anchor", F.lit(True))
        )
        is_single_batch = not (interval or files_per_batch)
        with using_defaults(self.spark, _UNLOAD_STATE_CONF if is_single_batch else {}):
            return StreamRun(self._progress_path, interval).start(
                combined_df,
                lambda writer: writer.outputMode("update").foreachBatch(self._record),
            )

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, file, row)`` per processed row.

        Among identical texts of any length, the row with the largest id is kept; null ids sort
        lowest. Null text equals empty text. Exactly one row per group is ``kept``, even among fully
        duplicated rows. Other input columns are ignored, and empty input returns no rows.
        """
        ledger_df = Dataset(self.spark, self._ledger_path).read()
        group_keys = ["digest", "variant"]
        row_key = F.struct("doc_id", *LOCATOR_COLUMNS)
        duplicate_groups = checkpoint_sized(
            ledger_df.groupBy(*group_keys)
            .agg(F.max(row_key).alias("keeper"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > 1)
        )
        canonical_key = F.coalesce("keeper", row_key)
        with reduced_broadcast_limit(self.spark):
            return lookup_join(ledger_df, duplicate_groups, group_keys, "left").select(
                "doc_id",
                canonical_key["doc_id"].alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (canonical_key == row_key).alias("kept"),
                "digest",
                *LOCATOR_COLUMNS,
            )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the ledger. ``variant`` is empty when a text matches its anchor."""
        spark = batch_df.sparkSession
        ledger = Dataset(spark, self._ledger_path)
        with overriding(spark, {"spark.sql.adaptive.enabled": "true"}), workspace(
            spark
        ) as work:
            # Even a replayed batch must be read once, because reading it updates the state store.
            rows_df = work.save(batch_df).frame
            if batch_id <= ledger.manifest().settings["batch"]:
                return
            is_anchor = F.col("is_anchor")
            matched_digests = work.save(rows_df.where(is_anchor).select("digest"))
            candidates_df = lookup_join(
                rows_df, matched_digests, ["digest"], "left_semi"
            )
            texts = self._fetch(
                candidates_df.select("digest", "is_anchor", *LOCATOR_COLUMNS), work
            )
            anchors = texts.where(is_anchor).select(
                "digest", F.col("text").alias("anchor_text")
            )
            variants = work.save(
                lookup_join(texts.frame.where(~is_anchor), anchors, ["digest"])
                .where(F.col("text") != F.col("anchor_text"))
                .select(*LOCATOR_COLUMNS, F.concat(F.lit("="), "text").alias("variant"))
            )
            entries_df = rows_df.where(~is_anchor).join(
                variants.join_side(), LOCATOR_COLUMNS, "left"
            )
            entries_df = entries_df.select(
                "doc_id", "digest", *LOCATOR_COLUMNS, "variant"
            )
            ledger.append(entries_df.fillna({"variant": ""}), batch=batch_id)

    def _fetch(self, df: DataFrame, work: Workspace) -> SizedFrame:
        """Add the normalised ``text`` for each locator, reading only the referenced files."""
        spark = df.sparkSession
        locators = work.save(df, files=F.collect_set("file"))
        paths = (
            Location.from_uri(spark, uri).literal for uri in locators.figures["files"]
        )
        source_df = (
            spark.read.schema(_INPUT_SCHEMA)
            .parquet(*paths)
            .select("text", *_locator_columns())
        )
        source_df = prefilter_by_keys(source_df, locators, work, *LOCATOR_COLUMNS)
        return work.save(
            source_df.join(locators.join_side(), LOCATOR_COLUMNS).withColumn(
                "text", self._text
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with ``StreamingDeduplicator``, leaving all columns unchanged.

    The rows are first staged in the shared scratch directory so the stream can locate them. The
    result reads from that copy, so it is not deleted.
    """
    spark = docs.sparkSession
    scratch_dir = Location(spark, new_scratch_path(spark, "dedup"))
    aliases = [
        "text" if name == "text" else f"c{i}" for i, name in enumerate(docs.columns)
    ]
    doc_id = F.col(aliases[docs.columns.index("doc_id")]).cast("long")
    staged_df = docs.toDF(*aliases).withColumn("doc_id", doc_id)
    input_dir = scratch_dir / "inbox"
    staged_df.write.parquet(str(input_dir), compression=COMPRESSION)
    deduplicator = StreamingDeduplicator(spark, str(input_dir), str(scratch_dir))
    deduplicator.start().awaitTermination()
    duplicates = checkpoint_sized(
        deduplicator.verdicts().where(~F.col("kept")).select(*LOCATOR_COLUMNS)
    )
    source_df = (
        spark.read.schema(staged_df.schema)
        .parquet(input_dir.literal)
        .select(*aliases, *_locator_columns())
    )
    with reduced_broadcast_limit(spark):
        deduplicated_df = source_df.join(
            duplicates.join_side(), LOCATOR_COLUMNS, "left_anti"
        )
    return deduplicated_df.select(*aliases).toDF(*docs.columns)


def _locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]
