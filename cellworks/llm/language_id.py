"""Span-level language identification for mixed-language text.

Each word's script narrows the candidates to languages that use it. Naive Bayes over character
unigrams and trigrams scores the word for each candidate. Viterbi decoding with a language switch
penalty then converts the word scores into spans.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.llm.batches import (
    Batches,
    apply_to_text,
    to_code_points,
    sizes_to_offsets,
    run_bounds,
    slice_batches,
    split_lists,
)
from cellworks.llm.viterbi import viterbi_decode
from cellworks.plans.sizing import ensure_parallelism

UNDETERMINED = "und"
SWITCH_PENALTY = 9.0
MIN_SCORE = 0.3
MIN_SCRIPT_SHARE = 0.02
MAX_MODEL_WEIGHTS = 1 << 25

# Unicode ranges per script. Letters outside these ranges share one fallback script.
SCRIPTS = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPTS) + 1
_MAX_BUCKET_BITS = 18
_SMOOTHING = 0.05
_FEATURE_OVERLAP = 3
_MAX_WORD_SCORE = 6.0
_EXCLUDED_SCORE = -1000.0
_MIN_NOVELTY = 0.02

_SPAN_ARROW_TYPE = pa.struct(
    {"lang": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RESULT_TYPE = (
    "STRUCT<lang_pred: STRING, score: DOUBLE, "
    "spans: ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>>"
)


class _CodePointTable:
    """Lookup tables mapping each code point to a letter flag, script id and lowercase form.

    Combining marks also count as word characters. All other characters map to 0.
    """

    def __init__(self) -> None:
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.is_letter = np.char.isalpha(codes.view("U1"))
        is_word_char = self.is_letter.copy()
        is_word_char[:0x2000] |= [
            unicodedata.category(chr(code))[0] == "M" for code in range(0x2000)
        ]
        self.script = np.full(len(codes), _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPTS.values(), 1):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        self.script *= is_word_char
        self.lower = codes * is_word_char
        for code in np.flatnonzero(np.char.isupper(codes.view("U1")) & is_word_char):
            self.lower[code] = ord(chr(code).lower()[0])


class _Words:
    """Texts tokenised into single-script words, with a unigram and trigram feature per letter."""

    def __init__(self, texts: list[str], char_table: _CodePointTable, bucket_bits: int):
        codes, text_starts = to_code_points(texts)
        scripts = char_table.script.take(codes)
        lower = char_table.lower.take(codes)
        runs = run_bounds(scripts)
        is_word = scripts[runs[:-1]] > 0
        starts = runs[:-1][is_word]
        ends = runs[1:][is_word]
        self.script = scripts[starts]
        self.size = ends - starts
        self.per_text = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start = starts - text_starts[self.text]
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        self.in_code = is_digit[starts - 1] | is_digit[ends]
        self.has_letter = np.logical_or.reduceat(
            char_table.is_letter.take(codes), text_starts[:-1]
        )

        is_word_char = scripts[1:-1] > 0
        unigrams = lower * np.uint32(0x9E3779B1)
        trigrams = (unigrams[:-2] + lower[1:-1]) * np.uint32(0x85EBCA6B) + lower[2:] + 1
        hashes = (
            unigrams[1:-1][is_word_char],
            trigrams[is_word_char] * np.uint32(0xC2B2AE35),
        )
        self.features = [ngram_hashes >> (32 - bucket_bits) for ngram_hashes in hashes]


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-likelihoods and scripts for each language, most frequent language first.

    ``familiar`` flags features that are more probable in a language than under a uniform
    distribution over buckets. ``novelty`` is the expected rate of unflagged trigrams in new text.
    """

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    alphabet: _CodePointTable
    familiar: np.ndarray
    novelty: np.ndarray

    def label(
        self, texts: list[str], switch_penalty: float = SWITCH_PENALTY
    ) -> pa.StructArray:
        """Return the fields described in ``identify_languages`` for a batch of texts."""
        words = _Words(texts, self.alphabet, self.weights.shape[1].bit_length() - 1)
        scores = self._word_scores(words)
        states = viterbi_decode(scores, words.per_text, switch_penalty)

        bounds = run_bounds(words.text, states)
        first, last = bounds[:-1], bounds[1:] - 1
        text_ids = words.text[first]
        lang_ids = states[first]
        span_scores = np.add.reduceat(scores, first, dtype=np.float64)
        likelihood = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihood[np.arange(len(first)), lang_ids] / likelihood.sum(
            axis=1
        )
        in_script_counts = np.add.reduceat(
            words.size * self.writes[states, words.script], first
        )
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(support, (text_ids, lang_ids), in_script_counts * confidence)
        letter_counts = np.maximum(np.bincount(words.text, words.size, len(texts)), 1)

        names = np.array(self.languages, object)
        is_valid = words.has_letter[text_ids]
        fields = (
            names[lang_ids],
            words.start[first],
            words.start[last] + words.size[last],
        )
        spans = pa.StructArray.from_arrays(
            [
                pa.array(values[is_valid], field.type)
                for values, field in zip(fields, _SPAN_ARROW_TYPE)
            ],
            fields=list(_SPAN_ARROW_TYPE),
        )
        predictions = np.where(
            words.has_letter, names[support.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(predictions, pa.string()),
                np.minimum(support.max(axis=1) / letter_counts, 1) * words.has_letter,
                split_lists(
                    spans,
                    sizes_to_offsets(
                        np.bincount(text_ids[is_valid], minlength=len(texts))
                    ),
                ),
            ],
            ["lang_pred", "score", "spans"],
        )

    def known_share(self, texts: list[str]) -> pa.Array:
        """Return the fraction of each text's letters in spans that match any trained language.

        Each word is scored against a background model in which ``familiar`` trigrams occur half as
        often as in the language. Entering the background state incurs the switch penalty, even at
        the start of a text, so a few outlier words do not lower the result. Words adjacent to
        digits, as in alphanumeric codes, get a neutral score.
        """
        words = _Words(texts, self.alphabet, self.weights.shape[1].bit_length() - 1)
        starts = sizes_to_offsets(words.size)[:-1]
        trigrams = words.features[1]
        log_ratios = np.empty((len(self.languages), len(starts)), np.float32)
        for row, is_frequent, novelty in zip(log_ratios, self.familiar, self.novelty):
            hits = np.add.reduceat(is_frequent.take(trigrams), starts, dtype=np.int32)
            row[:] = hits * np.log(2) + (words.size - hits) * np.log(
                2 * novelty / (1 + novelty)
            )
        is_candidate = self.writes[:, words.script]
        has_candidate = is_candidate.any(axis=0)
        best_ratio = (
            log_ratios.max(axis=0, where=is_candidate, initial=_EXCLUDED_SCORE)
            / _FEATURE_OVERLAP
        )
        best_ratio *= has_candidate & ~words.in_code
        best_ratio[np.diff(words.text, prepend=-1) > 0] += SWITCH_PENALTY
        scores = np.minimum(np.stack([best_ratio, -best_ratio], axis=1), 0)
        is_known = has_candidate & (
            viterbi_decode(scores, words.per_text, SWITCH_PENALTY) == 0
        )
        letter_counts = np.maximum(np.bincount(words.text, words.size, len(texts)), 1)
        known_counts = np.bincount(words.text, words.size * is_known, len(texts))
        return pa.array(known_counts / letter_counts * words.has_letter)

    def _word_scores(self, words: _Words) -> np.ndarray:
        """Return a row of language scores (at most 0) per word, all equal for unseen scripts."""
        starts = sizes_to_offsets(words.size)[:-1]
        scores = np.empty((len(self.languages), len(starts)), np.float32)
        for row, weights in zip(scores, self.weights):
            row[:] = np.add.reduceat(sum(map(weights.take, words.features)), starts)
        is_candidate = self.writes[:, words.script]
        max_scores = scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        relative_scores = np.maximum(
            (scores - max_scores) / _FEATURE_OVERLAP, -_MAX_WORD_SCORE
        )
        fallback_scores = np.float32(_EXCLUDED_SCORE) * is_candidate.any(axis=0)
        return np.ascontiguousarray(
            np.where(is_candidate, relative_scores, fallback_scores).T
        )


def learn_languages(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the feature counts of all rows with non-null ``text`` and ``lang``.

    Features are hashed into as many buckets as ``MAX_MODEL_WEIGHTS`` allows, which bounds the data
    collected and broadcast. If there are no such rows, the only language is ``und``.
    """
    train_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    lang_counts_df = train_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in lang_counts_df.collect()] or [UNDETERMINED]
    bits = min((MAX_MODEL_WEIGHTS // len(languages)).bit_length() - 1, _MAX_BUCKET_BITS)
    num_buckets = 1 << bits
    shape = (len(languages), num_buckets + _OTHER_SCRIPT + 1)

    def count_features(batches: Batches) -> Batches:
        char_table = _CodePointTable()
        counts = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                words = _Words(texts, char_table, bits)
                row = counts[languages.index(lang.as_py())]
                row[:num_buckets] += np.bincount(
                    np.concatenate(words.features), minlength=num_buckets
                )
                np.add.at(row[num_buckets:], words.script, words.size)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = ensure_parallelism(train_df).mapInArrow(
        count_features, "cell BIGINT, count BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    parts = np.hsplit(counts, [num_buckets])
    feature_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in parts
    )
    weights = np.log(feature_probs + _SMOOTHING * feature_probs.mean(axis=0) + 1e-12)
    is_frequent = feature_probs > 1 / num_buckets
    # Singletons estimate the unseen mass (Good-Turing). Trigrams are half of the features.
    rare_mass = 2 * feature_probs.sum(axis=1, where=~is_frequent | (parts[0] == 1))
    uses_script = script_probs >= MIN_SCRIPT_SHARE
    novelty = np.clip(rare_mass, _MIN_NOVELTY, 1)
    return LanguageModel(
        languages, weights, uses_script, _CodePointTable(), is_frequent, novelty
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``spans``, based only on the full ``text``.

    ``spans`` lists ``(lang, start, end)`` with code point offsets. ``score`` is the fraction of
    letters in spans of ``lang_pred``, weighted by span confidence. The highest-scoring language is
    predicted, with ties going to the one more frequent in the training data.

    Null text or text without letters yields ``und``, 0 and no spans. Text entirely in unseen
    scripts yields the most frequent language and 0. All rows and other columns are preserved.
    """
    predict = partial(model.label, switch_penalty=switch_penalty)
    prediction = apply_to_text(docs.sparkSession, predict, _RESULT_TYPE)
    return docs.drop("lang_pred", "score", "spans").select(
        "*", F.inline(F.array(prediction))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows where at least ``min_score`` of letters match trained languages.

    A text may mix any of them. An unseen language with similar spelling also matches.
    An untrained model cannot score text, so it rejects only texts without letters.
    """
    if not model.writes.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(
        apply_to_text(docs.sparkSession, model.known_share, "DOUBLE") >= min_score
    )
