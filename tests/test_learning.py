import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellworks.learning import associations
from cellworks.learning.classifier import TextClassifier
from cellworks.learning.new_terms import to_lexicon, discover_terms
from cellworks.learning.topics import learn_topics
from cellworks.learning.word_vectors import WordVectors, learn_word_vectors
from cellworks.learning.word_weights import learn_word_weights
from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.plans.settings import overriding
from cellworks.plans.sizing import checkpoint_sized
from cellworks.queries import models
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import MAY_1, CampusContext
from cellworks.sources.datasets import Dataset
from cellworks.sources.lexicons import read_lexicon
from tests import brute_force
from tests.odd_campus import UNSPACED_CHARS, random_terms
from tests.support import (
    dictionary,
    frame,
    rows,
    run_sql,
    stages_run,
    read_table_rows,
    texts,
)


def enumerate_segmentations(run, vocabulary):
    if not run:
        yield []
    for length in range(1, len(run) + 1):
        if run[:length] in vocabulary:
            yield from (
                [run[:length], *rest]
                for rest in enumerate_segmentations(run[length:], vocabulary)
            )


def test_word_weights_match_brute_force_em(spark):
    rng = random.Random(1)
    runs = [
        "".join(rng.choices(UNSPACED_CHARS[:5], k=rng.randint(1, 9))) for _ in range(80)
    ] * 2
    words = set(random_terms(rng, 200))
    vocabulary = {word for word in words if any(word in run for run in runs)} | set(
        "".join(runs)
    )
    probability = dict.fromkeys(vocabulary, 1 / len(vocabulary))
    for _ in range(5):
        counts = dict.fromkeys(vocabulary, 0.0)
        for run in runs:
            segmentations = [
                (tokens, math.prod(map(probability.get, tokens)))
                for tokens in enumerate_segmentations(run, vocabulary)
            ]
            total = sum(weight for _, weight in segmentations)
            for tokens, weight in segmentations:
                for token in tokens:
                    counts[token] += weight / total
        probability = {
            token: count / sum(counts.values()) for token, count in counts.items()
        }
    weights_df = learn_word_weights(
        texts(spark, [*runs, None, "latin"]), "text", dictionary(spark, words)
    )
    assert rows(weights_df) == [
        (t, pytest.approx(counts[t]), pytest.approx(probability[t]))
        for t in sorted(vocabulary)
    ]


def test_word_weights_cover_all_characters_of_long_run(spark):
    weights_df = learn_word_weights(
        texts(spark, ["甲乙" * 5000]), "text", dictionary(spark, ["甲乙", "乙甲"]), 2
    )
    assert sum(
        len(word) * count for word, count, _ in rows(weights_df)
    ) == pytest.approx(10_000)


def test_discovered_term_can_be_loaded_and_matched(spark, tmp_path):
    rng = random.Random(2)
    filler = [chr(0x5000 + i) for i in range(300)]
    lines = [
        term.join(rng.choices(filler, k=2))
        for term in ("新词", "旧语")
        for _ in range(6)
    ]
    lines += ["".join(rng.choices(filler, k=600)), None] + ["孤立"] * 6
    known_terms = frame(spark, [("旧语",), (None,)], "term STRING")
    Dataset(spark, str(tmp_path)).replace(
        to_lexicon(discover_terms(texts(spark, lines), "text", known_terms))
    )
    lexicon = read_lexicon(spark, str(tmp_path))
    assert rows(lexicon) == [("新词", "word")]
    assert rows(word_count(texts(spark, ["新词"]), "text", Dictionary(lexicon))) == [
        ("新词", 1)
    ]


def test_channel_predictions_match_naive_bayes(spark, odd_dir):
    lexicon = brute_force.split_lexicon(read_table_rows(odd_dir, "lexicon"))
    lines = {
        (row["file_id"], row["byte_offset"]): row
        for row in read_table_rows(odd_dir, "text_lines")
    }
    priors = Counter()
    counts = defaultdict(Counter)
    held_out = {}
    for key, row in lines.items():
        tokens = brute_force.word_count([row["line"]], *lexicon)
        if (
            row["channel"] is not None
            and row["written_at"]
            and row["written_at"].timestamp() < MAY_1 / 1000
        ):
            priors[row["channel"]] += 1
            counts[row["channel"]] += tokens
        else:
            held_out[key] = tokens
    vocabulary = set().union(*counts.values())

    def score(tokens, label):
        total = counts[label].total() + len(vocabulary)
        known = (word for word in tokens.elements() if word in vocabulary)
        return math.log(priors[label]) + sum(
            math.log((counts[label][w] + 1) / total) for w in known
        )

    predictions = rows(models.learn_channel_classifier(spark, odd_dir))
    assert [row[:2] for row in predictions] == sorted(held_out)
    for file_id, offset, _, predicted in predictions:
        tokens = held_out[file_id, offset]
        assert score(tokens, predicted) == pytest.approx(
            max(score(tokens, label) for label in priors)
        )


@pytest.mark.parametrize(("label", "text"), [(None, "words"), ("only", None)])
def test_classifier_handles_training_data_without_labels_or_tokens(spark, label, text):
    train_df = frame(spark, [(label, text)], "label STRING, text STRING")
    model = TextClassifier.train(train_df, "text", "label", dictionary(spark))
    assert rows(model.predict(texts(spark, ["words"]), "text", ["id"], "guess")) == [
        (0, "words", label)
    ]


def test_classifier_supports_high_cardinality_labels(spark):
    labelled = [(f"label {n}", str(n)) for n in range(1500)]
    train_df = frame(spark, labelled, "label STRING, text STRING")
    model = TextClassifier.train(train_df, "text", "label", dictionary(spark))
    predictions = model.predict(
        texts(spark, ["1499", "7 unseen"]), "text", ["id"], "guess"
    )
    assert [label for _, _, label in rows(predictions)] == ["label 1499", "label 7"]


def test_topics_recover_channels_without_labels(spark, medium_dir):
    channels = defaultdict(set)
    for row in read_table_rows(medium_dir, "text_lines"):
        channels[row["file_id"]].add(row["channel"])
    channel_counts = defaultdict(Counter)
    for file_id, token_count, topic in rows(
        models.learn_file_topics(spark, medium_dir)
    ):
        if (
            token_count >= 100
            and len(channels[file_id]) == 1
            and None not in channels[file_id]
        ):
            channel_counts[topic].update(channels[file_id])
    assert set(channel_counts) <= set(range(16))
    majority_count = sum(max(counts.values()) for counts in channel_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in channel_counts.values()) > 0.7
    )


def test_identical_documents_share_topic_and_top_words(spark):
    counts = [
        (n, word, 3)
        for n in range(6)
        for word in (("cat", "dog") if n % 2 else ("sun",))
    ]
    topics = learn_topics(
        frame(spark, counts, "doc BIGINT, word STRING, cnt BIGINT"), "doc"
    )
    even, odd = [topic for _, _, topic in rows(topics.assignments)][:2]
    assert rows(topics.assignments) == [
        (n, 6, odd) if n % 2 else (n, 3, even) for n in range(6)
    ]
    top_words = {(topic, word) for topic, _, word, _ in rows(topics.leading_words)}
    assert even != odd and top_words == {(even, "sun"), (odd, "cat"), (odd, "dog")}


def test_rare_words_form_topics_and_rank_as_top_words(spark):
    common = [(doc, f"common{n}", 1) for doc in range(100, 110) for n in range(4200)]
    rare = [
        (doc, f"{doc % 8}rare{n}", 1 + (n + doc) % 3)
        for doc in range(24)
        for n in range(12)
    ]
    counts = frame(spark, common + rare, "doc BIGINT, word STRING, cnt BIGINT")
    topics = learn_topics(counts, "doc", topics=9)
    doc_topics = [topic for _, _, topic in rows(topics.assignments)][:24]
    assert len(set(doc_topics)) == 8 and doc_topics == doc_topics[:8] * 3
    top_prefixes = {
        (topic, word[:2]) for topic, _, word, _ in rows(topics.leading_words)
    }
    assert len(top_prefixes) == 9 and top_prefixes >= {
        (doc_topics[i], f"{i}r") for i in range(8)
    }


def test_file_topics_count_tokens_and_store_top_words(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(CampusContext, "workspace", str(tmp_path))
    assignments = rows(models.learn_file_topics(spark, odd_dir))
    tokens = run_sql(
        odd_dir, f"SELECT file_id, word FROM {sql.DISTINCT_TOKENS}"
    ).to_pylist()
    assert {file: count for file, count, _ in assignments} == Counter(
        t["file_id"] for t in tokens
    )
    file_topics = {file: topic for file, _, topic in assignments}
    top_words = rows(Dataset(spark, f"{tmp_path}/topic_words").read())
    topic_words = {(file_topics[token["file_id"]], token["word"]) for token in tokens}
    assert {(topic, word) for topic, _, word, _ in top_words} <= topic_words
    vocab_sizes = sorted(Counter(topic for topic, _ in topic_words).items())
    expected_ranks = [
        (topic, n + 1) for topic, size in vocab_sizes for n in range(min(size, 10))
    ]
    assert [row[:2] for row in top_words] == expected_ranks


def test_words_with_shared_contexts_are_nearest_without_cooccurring(spark):
    rng = random.Random(3)
    topics = "abcdefgh"
    lines = [
        " ".join(
            [
                f"{topic}{rng.choice(['left', 'right'])}",
                *(topic + c for c in rng.sample("uvwxyz", 2)),
            ]
        )
        for topic in topics
        for _ in range(200)
    ]
    vectors = learn_word_vectors(
        texts(spark, [*lines, None, *["lonely"] * 20]), "text", dictionary(spark)
    )
    nearest = {word: neighbour for word, _, neighbour, _ in rows(vectors.closest(k=1))}
    assert all(nearest[f"{topic}left"] == f"{topic}right" for topic in topics)
    assert (
        all(word[0] == neighbour[0] for word, neighbour in nearest.items())
        and "lonely" not in nearest
    )


def test_word_at_min_count_is_retained_in_large_corpus(spark):
    lines = ["seldom seen"] * 10 + ["nearly enough"] * 9 + ["filler text " * 500] * 1500
    vectors = learn_word_vectors(
        texts(spark, lines), "text", dictionary(spark), dimensions=8
    )
    assert [word for word, _ in rows(vectors.table.frame)] == [
        "filler",
        "seen",
        "seldom",
        "text",
    ]


def test_bucketed_knn_has_high_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(200, 16)), 4, axis=0) + 0.4 * rng.normal(
        size=(800, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    records = zip(map(str, range(800)), matrix.tolist())
    vectors_df = frame(spark, records, "word STRING, vector ARRAY<DOUBLE>")
    neighbours_df = WordVectors(checkpoint_sized(vectors_df), 16).closest(
        k=3, words_per_bucket=50
    )
    actual = {
        (int(word), int(neighbour)) for word, _, neighbour, _ in neighbours_df.collect()
    }
    nearest = np.argsort(-matrix @ matrix.T)[:, 1:4].tolist()
    assert sum((i, j) in actual for i in range(800) for j in nearest[i]) > 0.95 * 2400


@pytest.mark.parametrize(
    ("words", "scatter", "words_per_bucket"),
    [(400, 1e-3, 10), (12, 1e-3, 1), (200, 1e3, 10)],
    ids=["crowded", "tiny blocks", "far apart"],
)
def test_knn_is_exact_for_clustered_and_dispersed_vectors(
    spark, words, scatter, words_per_bucket
):
    matrix = 1 + scatter * np.random.default_rng(0).normal(size=(words, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    records = zip(map(str, range(words)), matrix.tolist())
    vectors_df = frame(spark, records, "word STRING, vector ARRAY<DOUBLE>")
    neighbours_df = WordVectors(checkpoint_sized(vectors_df), 16).closest(
        10, words_per_bucket
    )
    actual = sorted(
        (int(word), int(neighbour)) for word, _, neighbour, _ in neighbours_df.collect()
    )
    nearest = np.argsort(-matrix @ matrix.T)[:, 1:11].tolist()
    assert actual == sorted((i, j) for i in range(words) for j in nearest[i])


def test_frequent_words_get_related_words_ranked_by_similarity(spark, small_dir):
    similarities = defaultdict(list)
    for word, rank, neighbour, similarity in rows(
        models.learn_related_words(spark, small_dir)
    ):
        assert word != neighbour and rank == len(similarities[word]) + 1
        similarities[word].append(similarity)
    assert all(
        len(s) == 10 and s == sorted(s, reverse=True) for s in similarities.values()
    )
    frequent = run_sql(
        small_dir, f"FROM {sql.WORD_COUNTS} WHERE cnt >= 10 AND length(word) > 1"
    )
    assert set(similarities) == set(frequent["word"].to_pylist())


def test_word_pairs_are_not_shuffled_as_individual_records(spark):
    rng = random.Random(0)
    lines = [
        " ".join(map(str, rng.choices(range(100, 500), k=100))) for _ in range(300)
    ]
    with stages_run(spark) as stages:
        vectors = learn_word_vectors(
            texts(spark, lines), "text", dictionary(spark), dimensions=4
        )
    assert vectors.table.rows == 400
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 30_000


def test_tiled_ppmi_matrix_matches_dense_reference(spark, either_plan, monkeypatch):
    monkeypatch.setattr(associations, "TOKENS_AT_ONCE", 10)
    rng = random.Random(1)
    lines = [rng.choices(range(20), k=rng.randint(1, 25)) for _ in range(40)]
    lines += lines[:5]
    counts = np.zeros((20, 20))
    for line in lines:
        for pos, word in enumerate(line):
            np.add.at(counts[word], line[pos + 1 : pos + 4], 1)
    counts += counts.T
    # Diagonal entries (self co-occurrences) are added twice, each time with half the count.
    sums, multiplicity = counts.sum(0), 1 + np.eye(20)
    expected = multiplicity * np.log(
        np.maximum(counts / multiplicity * sums.sum() / np.outer(sums, sums), 1)
    )
    text_df = texts(
        spark, [" rare ".join(str(10 + word) for word in line) for line in lines]
    )
    words = [(str(10 + word), word, 30) for word in range(20)]
    vocabulary = checkpoint_sized(
        frame(spark, words, "word STRING, word_no BIGINT, cnt BIGINT")
    )
    identity = frame(
        spark, enumerate(np.eye(20).tolist()), "word_no BIGINT, vector ARRAY<DOUBLE>"
    )
    with (
        overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}),
        associations.PpmiMatrix(
            text_df, "text", dictionary(spark), vocabulary, 3
        ) as matrix,
    ):
        product = [vector for _, vector in rows(matrix.times(identity, 20))]
    assert np.array(product) == pytest.approx(expected)
