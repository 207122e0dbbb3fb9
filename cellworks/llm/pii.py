"""Detect and mask personally identifiable information (PII).

Regexes match email addresses, IP addresses, card numbers and international phone numbers. A
trained tagger uses word shape and context to detect other PII, such as names, addresses and
secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.llm.batches import apply_to_text
from cellworks.llm.crf import Span, CrfTagger
from cellworks.llm.fitting import bounded_sample

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000

# Match an email's local part backwards from the "@", and an IP address only from the start of a
# number. Searching for either at every position would take quadratic time on long runs.
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]+")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RE = re.compile(r"[0-9]")

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)
_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, learned: BOOLEAN>>"
)


def learn_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> CrfTagger:
    """Train a CRF tagger on at most ``max_examples`` short ``(text, spans)`` rows.

    ``spans`` is an array of ``(kind, start, end)``. Null texts and incomplete spans are skipped.
    """
    sample = bounded_sample(
        labelled.select("text", "spans").dropna(subset="text"), max_examples
    )
    texts, spans = [], []
    for text, annotations in sample.collect():
        parsed_spans = (
            Span(span.kind, span.start, span.end) for span in annotations or () if span
        )
        texts.append(text)
        spans.append([span for span in parsed_spans if None not in span])
    return CrfTagger(texts, spans)


def detect_pii(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Add or replace ``spans`` with every ``(kind, start, end, learned)`` in the full ``text``.

    Offsets are in code points. Spans are sorted by start, then in ``PATTERN_KINDS`` order. Regex
    matches of different kinds may overlap; predicted spans that overlap a regex match are dropped.
    Null and empty texts have no spans. All rows, including duplicates, and all other columns are
    preserved.
    """

    def detect_spans(texts: list[str]) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger), pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn(
        "spans", apply_to_text(docs.sparkSession, detect_spans, _SPANS_TYPE)
    )


def mask_pii(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Replace each span ``detect_pii`` finds in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays
    null, and all rows and other columns are preserved.
    """

    def mask_texts(texts: list[str]) -> pa.Array:
        texts_with_spans = zip(texts, _find_all_spans(texts, tagger))
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    masked_text = apply_to_text(docs.sparkSession, mask_texts, "STRING")
    return docs.withColumn("text", F.coalesce(masked_text, "text"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost matches that pass validation. Rejected ones are not retried."""
    spans = list(_find_emails(text))
    if _DIGIT_RE.search(text):
        rules = (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def _find_all_spans(
    texts: list[str], tagger: CrfTagger
) -> list[list[tuple[str, int, int, bool]]]:
    results = []
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        pattern_spans, covered = find_pattern_spans(text), bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        spans = [(*span, False) for span in pattern_spans]
        spans += [
            (*span, True)
            for span in predicted_spans
            if not any(covered[span.start : span.end])
        ]
        results.append(sorted(spans, key=lambda span: span[1]))
    return results


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        local_part = _LOCAL_PART_RE.match(text[search_start : domain.start()][::-1])
        if local_part:
            yield Span("email", domain.start() - local_part.end(), domain.end())
        search_start = domain.end() if local_part else domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_RE.findall(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT_RE.findall(match)) <= 15
