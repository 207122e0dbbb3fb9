"""Topic clustering using spherical k-means on TF-IDF vectors, with centroids in a DataFrame.

Weights are fixed-point integers, so sums are independent of row order and identical documents
always get the same topic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.plans.joins import is_common_key, long_tail_join, lookup_join
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.sizing import SizedFrame, checkpoint_sized, text_sized_shuffles
from cellworks.plans.workspace import Workspace, scratch_tables

SEEDS_PER_TOPIC = 8
FIXED_POINT_SCALE = 1 << 20
WORDS_PER_SALT_BUCKET = 100_000


@dataclass(frozen=True)
class TopicModel:
    """The result of ``learn_topics``.

    Attributes:
        assignments: each document with its ``token_count`` and ``topic``.
        leading_words: ``(topic, word_rank, word, weight)``, the top-weighted words per topic.
    """

    assignments: DataFrame
    leading_words: DataFrame


def learn_topics(
    counts: DataFrame,
    doc_col: str,
    topics: int = 16,
    words_per_topic: int = 10,
    iterations: int = 6,
    seed: int = 0,
) -> TopicModel:
    """Cluster documents into topics from their word counts ``(doc_col, word, cnt)``.

    The vocabulary is not pruned, so any word can rank among a topic's top words. Neither a
    document's words nor the vocabulary are collected: each iteration joins by word and aggregates
    by document, and vice versa. Vectors are stored partitioned by document, and only the entries
    for rare words are shuffled.
    """
    if min(topics, iterations) < 1:
        raise ValueError("At least one topic and one iteration are needed")
    with scratch_tables(counts.sparkSession) as workspace:
        with text_sized_shuffles(counts):
            postings = workspace.save(
                counts.select(F.col(doc_col).alias("doc"), "word", "cnt")
            )
        token_count = F.sum("cnt").alias("token_count")
        doc_lengths = checkpoint_sized(postings.frame.groupBy("doc").agg(token_count))
        vectors = _build_tfidf_vectors(postings, doc_lengths.rows, workspace)
        labels = _init_topic_labels(vectors, doc_lengths.frame, topics, seed)
        for _ in range(iterations):
            previous_labels, labels = labels, _assign_nearest_topics(
                vectors, labels, topics
            )
            if labels.figures == previous_labels.figures:
                break
        weights = (
            lookup_join(vectors, labels, ["doc"])
            .groupBy("topic", "word")
            .agg((F.sum("weight") / FIXED_POINT_SCALE).alias("weight"))
        )
        order = [F.desc("weight"), "word"]
        top_words = checkpoint_sized(
            top_k_per_group(weights, ["topic"], order, words_per_topic, "word_rank")
        )
    return TopicModel(
        doc_lengths.frame.join(labels.join_side(), "doc").withColumnRenamed(
            "doc", doc_col
        ),
        top_words.frame.select("topic", "word_rank", "word", "weight"),
    )


def _build_tfidf_vectors(
    postings: SizedFrame, num_docs: int, workspace: Workspace
) -> DataFrame:
    """Build sublinear TF-IDF vectors as ``(doc, word, is_common, weight)`` rows.

    Vectors are L2-normalized and partitioned by document, with salting for very large documents.
    """
    idf = F.log((num_docs + 1) / F.count("*")).alias("idf")
    idf_by_word = checkpoint_sized(
        postings.frame.groupBy("word").agg(idf, is_common_key(postings))
    )
    tfidf = F.ceil((1 + F.log("cnt")) * F.col("idf") * 256)
    weighted = long_tail_join(postings.frame, idf_by_word, ["word"]).withColumn(
        "raw", tfidf
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length")
    num_salt_buckets = F.ceil(F.count("*") / WORDS_PER_SALT_BUCKET).alias("lanes")
    doc_stats = checkpoint_sized(weighted.groupBy("doc").agg(norm, num_salt_buckets))
    weight = F.ceil(F.col("raw") * FIXED_POINT_SCALE / F.col("length")).alias("weight")
    salt = F.pmod(F.xxhash64("word"), "lanes").alias("lane")
    normalized = lookup_join(weighted, doc_stats, ["doc"]).select(
        "doc", "word", "is_common", weight, salt
    )
    return workspace.save(normalized.repartition("doc", "lane").drop("lane")).frame


def _init_topic_labels(
    vectors: DataFrame, doc_lengths: DataFrame, topics: int, seed: int
) -> SizedFrame:
    """Initialize topic labels by clustering a small sample biased towards longer documents."""
    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "doc"), F.lit(FIXED_POINT_SCALE)
    ) / F.sqrt("token_count")
    seed_docs = [
        row.doc
        for row in doc_lengths.orderBy(sample_key, "doc").head(SEEDS_PER_TOPIC * topics)
    ]
    seed_vectors = checkpoint_sized(vectors.where(F.col("doc").isin(seed_docs)))
    other_vectors = seed_vectors.select(
        F.col("doc").alias("other"), "word", F.col("weight").alias("factor")
    )
    dot_products = (
        lookup_join(seed_vectors.frame, other_vectors, ["word"])
        .groupBy("doc", "other")
        .agg(F.sum(F.col("weight") * F.col("factor")))
    )
    doc_to_index = {doc: index for index, doc in enumerate(seed_docs)}
    similarity = np.zeros((len(seed_docs), len(seed_docs)))
    for doc, other_doc, dot_product in dot_products.collect():
        similarity[doc_to_index[doc], doc_to_index[other_doc]] = dot_product
    labels = list(zip(seed_docs, _cluster_agglomerative(similarity, topics).tolist()))
    schema = f"{doc_lengths.select('doc').schema.toDDL()}, topic BIGINT"
    return checkpoint_sized(
        doc_lengths.sparkSession.createDataFrame(labels, schema).coalesce(1)
    )


def _cluster_agglomerative(gram: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster vectors bottom-up from their Gram matrix and return their cluster labels.

    Each step merges the two clusters with the smallest loss ``|a| + |b| - |a + b|``, where ``a``
    and ``b`` are their vector sums.
    """
    labels = np.arange(len(gram))
    while len(gram) > num_clusters:
        squared_norms = np.diag(gram)
        merged_norms = np.sqrt(squared_norms[:, None] + squared_norms + 2 * gram)
        loss = np.sqrt(squared_norms)[:, None] + np.sqrt(squared_norms) - merged_norms
        loss[np.tril_indices(len(loss))] = np.inf
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        gram[target] += gram[source]
        gram[:, target] += gram[:, source]
        gram = np.delete(np.delete(gram, source, 0), source, 1)
        labels = np.where(labels == source, target, labels - (labels > source))
    return labels


def _assign_nearest_topics(
    vectors: DataFrame, labels: SizedFrame, topics: int
) -> SizedFrame:
    """Compute centroids from the labelled documents and assign each document to the nearest."""
    topic_ids = range(topics)
    sums = (F.expr(f"sum(if(topic = {topic}, weight, 0))") for topic in topic_ids)
    centroids = checkpoint_sized(
        lookup_join(vectors, labels, ["doc"])
        .groupBy("word", "is_common")
        .agg(F.array(*sums).alias("sums")),
        **{
            f"length_{topic}": F.expr(f"sqrt(sum(pow(sums[{topic}], 2)))")
            for topic in topic_ids
        },
    )
    scales = [
        FIXED_POINT_SCALE / (centroids.figures[f"length_{topic}"] or 1)
        for topic in topic_ids
    ]
    scaled = F.array(
        *(F.expr(f"ceil(sums[{topic}] * {scales[topic]}D)") for topic in topic_ids)
    )
    is_common = F.col("is_common")
    columns = ("word", scaled.alias("scaled"))
    common_weights = checkpoint_sized(centroids.frame.where(is_common).select(*columns))
    rare_weights = centroids.frame.where(~is_common).select(*columns).hint("merge")
    scores = (F.expr(f"sum(weight * scaled[{topic}])") for topic in topic_ids)
    nearest_topic = F.array_position("scores", F.array_max("scores")) - 1
    # If a document shares no words with any centroid, fall back to hashing its top-weighted word.
    fallback_topic = F.pmod(
        F.max(
            F.col("weight") * FIXED_POINT_SCALE
            + F.pmod(F.hash("word"), FIXED_POINT_SCALE)
        )
        % FIXED_POINT_SCALE,
        topics,
    )
    return checkpoint_sized(
        lookup_join(vectors.where(is_common), common_weights, ["word"], "left")
        .unionByName(vectors.where(~is_common).join(rare_weights, "word", "left"))
        .groupBy("doc")
        .agg(F.array(*scores).alias("scores"), fallback_topic.alias("by_word"))
        .select("doc", F.coalesce(nearest_topic, "by_word").alias("topic")),
        fingerprint=F.bit_xor(F.xxhash64("doc", "topic")),
    )
