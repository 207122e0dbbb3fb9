"""Predefined queries over a directory with ``documents`` and ``embeddings`` Parquet datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.llm import bpe, packing
from cellworks.llm.codec import ID_TYPE, BpeCodec
from cellworks.llm.embedding_dedup import find_embedding_duplicates
from cellworks.llm.exact_dedup import StreamingDeduplicator
from cellworks.llm.language_id import identify_languages, learn_languages
from cellworks.llm.licenses import scan_licenses, build_default_model
from cellworks.llm.near_dedup import find_near_duplicates
from cellworks.llm.pii import PATTERN_KINDS, detect_pii, learn_tagger
from cellworks.llm.pii_examples import generate_examples
from cellworks.llm.records import RecordSet
from cellworks.plans.scratch import new_scratch_path
from cellworks.plans.sizing import ensure_parallelism

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
NUM_FOLDS = 5
RECORD_END_ID = 2
PACKING_END_ID = 0

EXACT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return bpe.encode(read_documents(spark, data_dir), BpeCodec(), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication, marking the largest id in each group as kept."""
    source_path = f"{data_dir}/documents.parquet"
    state_path = new_scratch_path(spark, "dedup")
    deduplicator = StreamingDeduplicator(spark, source_path, state_path)
    deduplicator.start().awaitTermination()
    return deduplicator.verdicts().select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document's paragraphs."""
    return scan_licenses(read_documents(spark, data_dir), build_default_model(spark))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a word bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=2)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, cluster embeddings connected by a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on all of them."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.where(~is_held_out))
    return identify_languages(
        ensure_parallelism(docs.select("doc_id", "text")), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""
    docs = ensure_parallelism(read_documents(spark, data_dir).select("doc_id", "text"))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(docs, learn_tagger(generate_examples(spark))).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back and summarise each record."""
    records = RecordSet(spark, new_scratch_path(spark, "records"))
    records.write(read_documents(spark, data_dir), BpeCodec(), RECORD_END_ID)
    return records.read().select(
        "doc_id",
        "start",
        (F.length("tokens") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir), BpeCodec(), PACKING_END_ID
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(formatted, ",")
