"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.llm.codec import BpeCodec
from cellworks.llm.exact_dedup import drop_exact_duplicates
from cellworks.llm.language_id import filter_by_language_score, learn_languages
from cellworks.llm.near_dedup import drop_near_duplicates
from cellworks.llm.packing import chunk_documents, pack
from cellworks.llm.pii import learn_tagger, mask_pii
from cellworks.llm.pii_examples import generate_examples
from cellworks.llm.queries import PACKING_END_ID, read_documents
from cellworks.plans.scratch import new_scratch_path
from cellworks.sources.filesystem import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows labeled with ``lang`` and drop texts in other languages.

    Null texts and texts without letters are dropped. Unlabeled rows are scored on their text like
    any other, and duplicate rows are kept or dropped together. If no row is labeled, all texts
    containing letters are kept.
    """
    return filter_by_language_score(docs, learn_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles; keep each cluster's smallest id.

    Rows with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    All rows are kept, including duplicates, and null text stays null.
    """
    masked_df = mask_pii(docs, learn_tagger(generate_examples(spark)))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of at most 2,048 tokens.

    Chunks include their ``tokens``, which ``packing.assemble_sequences`` concatenates into
    sequences. Null or empty text yields a chunk with a single end token. Duplicate rows and rows
    with null ids are packed too.
    """
    chunks = chunk_documents(docs, BpeCodec(), PACKING_END_ID)
    return pack(chunks.withColumn("ids_crc32", F.crc32("tokens")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = Location(spark, new_scratch_path(spark, "corpus"))
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(str(scratch_dir / name))
        docs = spark.read.schema(result_df.schema).parquet((scratch_dir / name).literal)
    return docs
