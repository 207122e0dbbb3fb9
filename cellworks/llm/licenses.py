"""Licence notice detection in documents, using only DataFrame operations.

Multinomial logistic regression over a paragraph's word unigrams and bigrams predicts a licence
family or ``unknown``. A temperature and a bias towards ``unknown`` are calibrated on held-out
paragraphs. A prediction is confirmed only if the paragraph also contains most of a template for
that family. Notices wrapped over several lines are detected at sentence or block level.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellworks.llm import license_catalog
from cellworks.llm.fitting import bounded_sample, minimise_adam, softmax, sum_rows_by
from cellworks.llm.license_catalog import UNKNOWN
from cellworks.plans.joins import lookup_join
from cellworks.plans.scratch import new_scratch_path
from cellworks.plans.sizing import SizedFrame, checkpoint_sized, ensure_parallelism
from cellworks.sources.filesystem import Location

MAX_EXAMPLES = 20_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.8
LINE_BREAK = "\n"
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()

_BLANK_LINES = r"\n\s*\n"
_SENTENCE_END = r"[.!?]\s+"
_LABELLED_SCHEMA = "family STRING, text STRING"
_FEATURE_SCHEMA = "ngram STRING, feature INT, weights ARRAY<DOUBLE>"
_TEMPLATE_SCHEMA = "family STRING, templates ARRAY<ARRAY<INT>>"
_HOLDOUT_INTERVAL = 5
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier and its templates.

    Attributes:
        families: the class labels; the first is ``unknown``.
        intercepts: each class's score for a paragraph without features.
        features: ``(ngram, feature, weights)``, with one weight per class.
        templates: ``(family, templates)``, where each template is a list of feature ids.
    """

    families: list[str]
    intercepts: list[float]
    features: SizedFrame
    templates: SizedFrame


def build_default_model(spark: SparkSession) -> LicenseModel:
    """Train a model on the licence families in ``license_catalog``."""
    return learn_licenses(
        _table(spark, license_catalog.build_labelled_paragraphs(), _LABELLED_SCHEMA),
        _table(spark, license_catalog.templates(), _LABELLED_SCHEMA),
    )


def learn_licenses(
    labelled_df: DataFrame, templates_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LicenseModel:
    """Train a model from labelled paragraphs and confirmation templates, both ``(family, text)``.

    At most ``max_examples`` rows of each are used, and rows with nulls are dropped. A fifth of
    the paragraphs is held out to calibrate the probabilities.
    """
    spark = labelled_df.sparkSession
    examples, templates = (
        _collect_ngram_sets(df, max_examples) for df in (labelled_df, templates_df)
    )
    families = [UNKNOWN, *sorted({family for family, _ in examples} - {UNKNOWN})]
    vocabulary = sorted(
        {ngram for _, ngrams in examples + templates for ngram in ngrams}
    )
    ngram_to_id = {ngram: feature_id for feature_id, ngram in enumerate(vocabulary, 1)}
    weights = _fit_calibrated_weights(
        [[0, *map(ngram_to_id.get, ngrams)] for _, ngrams in examples],
        np.eye(len(families))[[families.index(family) for family, _ in examples]],
        len(vocabulary) + 1,
    ).tolist()
    templates_by_family: dict[str, list[list[int]]] = {}
    for family, ngrams in templates:
        if ngrams:
            templates_by_family.setdefault(family, []).append(
                [*map(ngram_to_id.get, ngrams)]
            )
    features = (
        (ngram, feature_id, weights[feature_id])
        for ngram, feature_id in ngram_to_id.items()
    )
    return LicenseModel(
        families,
        weights[0],
        checkpoint_sized(_table(spark, features, _FEATURE_SCHEMA)),
        checkpoint_sized(_table(spark, templates_by_family.items(), _TEMPLATE_SCHEMA)),
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, separator: str = LINE_BREAK
) -> DataFrame:
    """Return ``(doc_id, paragraph, family, probability, template_share)`` per licence prediction.

    Full texts are split on the regular expression ``separator``, and paragraphs are numbered
    from 0. Paragraphs classified as ``unknown``, which also wins ties, are omitted.
    ``template_share`` is the fraction of the family's best-matching template found in the
    paragraph. Only the feature ids of in-vocabulary n-grams are shuffled.
    """
    paragraphs_df = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", F.posexplode(F.split("text", separator)).alias("paragraph", "text")
    )
    return _classify(paragraphs_df, model)


def _classify(passages_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Replace ``text`` with ``family``, ``probability`` and ``template_share``; drop unknowns."""
    keys = passages_df.drop("text").columns
    # The content hash distinguishes passages from different rows that share an id.
    group_keys = [*keys, "content"]
    ngrams_df = _with_ngrams(passages_df.withColumn("content", F.xxhash64("text")))
    features_df = (
        lookup_join(ngrams_df, model.features.select("ngram", "feature"), ["ngram"])
        .groupBy(*group_keys)
        .agg(F.collect_set("feature").alias("features"))
        .select(*group_keys, F.explode(F.sort_array("features")).alias("feature"))
    )
    scores = (
        F.sum(F.col("weights")[k]) + bias for k, bias in enumerate(model.intercepts)
    )
    max_score = F.array_max("scores")
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    predictions_df = (
        lookup_join(
            features_df, model.features.select("feature", "weights"), ["feature"]
        )
        .groupBy(*group_keys)
        .agg(
            F.array(*scores).alias("scores"),
            F.collect_list("feature").alias("features"),
        )
        .withColumn(
            "family", F.lit(model.families)[F.array_position("scores", max_score) - 1]
        )
        .where(F.col("family") != UNKNOWN)
    )
    template_shares = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect(template, "features"))
        / F.size(template),
    )
    return lookup_join(predictions_df, model.templates, ["family"], "left").select(
        *keys,
        "family",
        (1 / softmax_denominator).alias("probability"),
        F.coalesce(F.array_max(template_shares), F.lit(0.0)).alias("template_share"),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Return ``(doc_id, license, probability, families, n_confirmed, n_unconfirmed)`` per document.

    ``license`` is the family of the most probable confirmed paragraph, with ties broken by name,
    and ``families`` is a comma-separated list of all confirmed families. If there are none, as for
    null or empty text, they are ``unknown`` and empty, and the probability is null. Rows with the
    same id, including null, count as one document, and duplicate rows have no effect. Other columns
    are ignored, and empty input returns no rows.

    When splitting on line breaks, each block of consecutive non-blank lines is also classified by
    its multi-line sentences and as a whole. To avoid double counting, each block and family uses
    only the granularity (``reading``) with the most confirmations, or the finest on a tie.
    """
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("template_share") >= min_template_share
    )
    granularity_stats_df = (
        _classify(_split_passages(docs, separator), model)
        .groupBy("doc_id", "block", "family", "reading")
        .agg(
            F.max(F.when(is_confirmed, F.col("probability"))).alias("probability"),
            F.count_if(is_confirmed).alias("n_confirmed"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    count_cols = ("n_confirmed", "n_unconfirmed")
    best = F.max_by(
        F.struct("probability", *count_cols), F.struct("n_confirmed", -F.col("reading"))
    )
    block_stats_df = granularity_stats_df.groupBy("doc_id", "block", "family").agg(
        best.alias("best")
    )

    def when_confirmed(value: Column | str) -> Column:
        return F.when(
            F.col("n_confirmed") > 0, F.col(value) if isinstance(value, str) else value
        )

    top_prediction = F.min(when_confirmed(F.struct(-F.col("probability"), "family")))
    return (
        block_stats_df.select("doc_id", "family", "best.*")
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(top_prediction["family"], F.lit(UNKNOWN)).alias("license"),
            F.max("probability").alias("probability"),
            F.array_join(
                F.sort_array(F.collect_set(when_confirmed("family"))), ","
            ).alias("families"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        )
    )


def _split_passages(docs: DataFrame, separator: str) -> DataFrame:
    """Split into ``(doc_id, block, reading, passage, text)``; ``reading`` 0 is the finest split."""
    blocks = F.array("text")
    segmentations = [F.split("text", separator)]
    if separator == LINE_BREAK:
        blocks = F.split("text", _BLANK_LINES)
        for segments in (F.split("text", _SENTENCE_END), F.array("text")):
            segmentations.append(
                F.filter(segments, lambda text: text.contains(LINE_BREAK))
            )
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", F.posexplode(blocks).alias("block", "text"))
        .select(
            "doc_id",
            "block",
            F.posexplode(F.array(*segmentations)).alias("reading", "texts"),
        )
        .select(
            "doc_id", "block", "reading", F.posexplode("texts").alias("passage", "text")
        )
    )


def _with_ngrams(paragraphs_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word unigram and bigram."""
    other_cols = paragraphs_df.drop("text").columns
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigram = F.concat("word", F.lit(" "), "next")
    return (
        paragraphs_df.select(*other_cols, words.alias("words"))
        .select(
            *other_cols,
            F.inline_outer(F.arrays_zip("words", next_words)).alias("word", "next"),
        )
        .select(*other_cols, F.explode(F.array("word", bigram)).alias("ngram"))
    )


def _collect_ngram_sets(
    labelled_df: DataFrame, max_rows: int
) -> list[tuple[str, list[str]]]:
    """Collect each sampled paragraph's family and n-grams, excluding stop-word-only n-grams."""
    sample_df = bounded_sample(labelled_df.select("family", "text").dropna(), max_rows)
    has_content_word = (
        F.size(F.array_except(F.split("ngram", " "), F.lit(STOP_WORDS))) > 0
    )
    ngram_sets_df = (
        _with_ngrams(sample_df.withColumn("content", F.xxhash64("text")))
        .groupBy("content", "family")
        .agg(F.sort_array(F.collect_set(F.when(has_content_word, F.col("ngram")))))
    )
    return [(family, ngrams) for _, family, ngrams in sorted(ngram_sets_df.collect())]


def _fit_calibrated_weights(
    examples: list[list[int]], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit calibrated weights, one row per feature. Every example has feature 0, the intercept."""
    example_ids = np.repeat(
        np.arange(len(examples)), [len(example) for example in examples]
    )
    feature_ids = np.array(
        [feature_id for example in examples for feature_id in example], np.intp
    )
    is_held_out = np.arange(1, len(examples) + 1) % _HOLDOUT_INTERVAL == 0

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return sum_rows_by(example_ids, weights[feature_ids], len(examples))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (softmax(compute_logits(weights)) - labels) * ~is_held_out[:, None]
        return (
            sum_rows_by(feature_ids, errors[example_ids], num_features)
            + _WEIGHT_DECAY * weights
        )

    weights = minimise_adam(
        compute_gradient,
        (num_features, labels.shape[1]),
        _TRAINING_STEPS,
        _LEARNING_RATE,
    )
    temperature, bias = calibrate(
        compute_logits(weights)[is_held_out], labels[is_held_out]
    )
    weights /= temperature
    weights[0, 0] += bias
    return weights


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and class 0 bias that maximise the likelihood of ``labels``.

    As in Platt scaling, the targets are smoothed to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0, 0.0
    n, num_classes = labels.shape
    targets = (labels * n + 1 / num_classes) / (n + 1)
    is_first = np.arange(num_classes) == 0

    def compute_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        return -(
            targets * np.log(softmax(logits / temperature + bias * is_first) + 1e-300)
        ).sum()

    return min(
        product(np.geomspace(0.25, 4, 25), np.linspace(-3, 3, 25)), key=compute_loss
    )


def _table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Stage a small table in shared scratch storage so executors need no Python worker to read it."""
    columns = StructType.fromDDL(schema).names
    file = Location(spark, new_scratch_path(spark, "model"))
    file.write_text("\n".join(json.dumps(dict(zip(columns, row))) for row in rows))
    return spark.read.schema(schema).json(file.literal)
