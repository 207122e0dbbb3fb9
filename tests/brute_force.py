"""Brute-force reference implementations used to verify the Spark operators."""

from __future__ import annotations

import re
from collections import Counter

from cellworks.functions.text import CHINESE_NUMERALS, CJK_RANGES

UNSPACED_RUN_PATTERN = re.compile(
    "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in CJK_RANGES) + "]+"
)
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)*"


def fold(text, uppercase_chars="A-ZÀ-ÖØ-Þ"):
    halfwidth = "".join(
        chr(ord(c) - 0xFEE0) if 0xFF01 <= ord(c) <= 0xFF5E else c for c in text
    )
    return re.sub(
        f"[{uppercase_chars}]", lambda match: match.group().lower(), halfwidth
    )


def matches(pattern, text):
    return {(match.start(), match.group()) for match in re.finditer(pattern, text)}


def alphabetic_spans(normalized, letters="a-zß-öø-ÿ"):
    word_pattern = f"[{letters}]+"
    candidates = matches(f"[{letters}0-9]+(?:[#&+.@_-]+[{letters}0-9]+)*", normalized)
    mixed_spans = {
        span
        for span in candidates
        if not re.fullmatch(f"{word_pattern}|{NUMBER_PATTERN}", span[1])
    }
    return (
        matches(word_pattern, normalized)
        | matches(NUMBER_PATTERN, normalized)
        | mixed_spans
    )


def term_spans(text, terms, max_length=24):
    return {
        (start, text[start:end])
        for run in UNSPACED_RUN_PATTERN.finditer(text)
        for start in range(run.start(), run.end())
        for end in range(start + 1, min(run.end(), start + max_length) + 1)
        if text[start:end] in terms
    }


def add_unmatched_chars(text, spans):
    covered = {start + offset for start, word in spans for offset in range(len(word))}
    return spans | {
        (i, c)
        for i, c in enumerate(text)
        if i not in covered and UNSPACED_RUN_PATTERN.match(c)
    }


def unspaced_spans(normalized, words, units):
    unit_spans = {
        (start, unit)
        for start, unit in term_spans(normalized, units)
        if start and normalized[start - 1] in CHINESE_NUMERALS + "0123456789"
    }
    spans = (
        term_spans(normalized, words)
        | matches(f"[{CHINESE_NUMERALS}]+", normalized)
        | unit_spans
    )
    return add_unmatched_chars(normalized, spans)


def tokens(text, words=(), units=()):
    """Tokenize text into sorted ``(start, word)`` pairs."""
    normalized = fold(text or "")
    return sorted(
        alphabetic_spans(normalized) | unspaced_spans(normalized, words, units)
    )


def word_count(lines, words=(), units=()):
    return Counter(word for line in lines for _, word in tokens(line, words, units))


def split_lexicon(lexicon):
    return tuple(
        {row["term"] for row in lexicon if row["kind"] == kind}
        for kind in ("word", "unit")
    )


def file_lines(files):
    """Yield ``(file_path, line)`` pairs from whole-file rows, skipping hidden paths."""
    for file in files:
        if not re.search(r"(\A|/)[_.]", file["file_path"]):
            for line in file["raw_bytes"].removeprefix(b"\xef\xbb\xbf").splitlines():
                yield file["file_path"], line.decode(errors="replace")


def versions_by_column(*writes):
    """Map each column to its sorted ``(ts, value)`` versions.

    Timestamp ties are resolved by the latest write, then by the largest value.
    """
    columns = {}
    for write in writes:
        for *column, ts, value in sorted(write):
            columns.setdefault(tuple(column), {})[ts] = value
    return {
        column: sorted(versions.items()) for column, versions in sorted(columns.items())
    }


def newest(max_versions, *writes):
    return [
        (*c, *v)
        for c, versions in versions_by_column(*writes).items()
        for v in versions[-max_versions:]
    ]
