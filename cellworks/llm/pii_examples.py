"""Generate a small labelled training set for the PII tagger. All values are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each PII kind to its context prefixes and value templates. In a template, {N} is a
# capitalised word, {n} a lowercase word, {3d} three digits, {4U} four uppercase letters or digits,
# {8x} eight hexadecimal digits and {8b} eight alphanumeric characters.
PII_TEMPLATES = {
    "name": (
        [
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Dear ",
            "my name is ",
            "Name: ",
            "signed by ",
        ]
        + ["Herr ", "Frau ", "Madame ", "Monsieur ", "Señor ", "Señora "],
        ["{N} {N}", "{N} {N}", "{N}", "{N} {N}-{N}"],
    ),
    "address": (
        ["", "", "at ", "lives at ", "Address: "],
        [
            "{2d} {N} Street",
            "{3d} {N} Avenue",
            "{4d} {N} Road",
            "{1d} {N} Lane",
            "{3d} {N} Street",
        ]
        + ["{2d} {N} Drive", "{N} Straße {2d}", "{2d} rue {N}", "Calle {N} {2d}"],
    ),
    "local_phone": (
        ["", "", "call ", "Tel. ", "phone: "],
        ["({3d}) {3d}-{4d}", "{3d}-{3d}-{4d}", "{3d}.{3d}.{4d}", "0{2d} {4d} {4d}"],
    ),
    "spelled_email": (
        ["", "write to ", "mail: "],
        [
            "{n} [at] {n} [dot] org",
            "{n} (at) {n} (dot) com",
            "{n}(at){n}.net",
            "{n} [at] {n}.com",
        ],
    ),
    "national_id": (
        ["", "SSN ", "SSN: ", "social security number "],
        ["{3d}-{2d}-{4d}"],
    ),
    "birth_date": (
        ["born ", "born on ", "DOB: ", "date of birth: ", "geboren am "],
        ["{4d}-{2d}-{2d}", "{2d}/{2d}/{4d}", "{2d}.{2d}.{4d}", "{2d} {N} {4d}"],
    ),
    "bank_account": (
        ["IBAN ", "IBAN: ", "account "],
        [
            "DE{20d}",
            "DE{2d} {4d} {4d} {4d} {4d} {2d}",
            "GB{2d} BANK {4d} {4d} {4d} {2d}",
        ],
    ),
    "secret": (
        ['token = "', 'api_key = "', "secret: ", "password=", "Bearer ", "access key "],
        ["{40x}", "{32x}", "{64x}", "{24b}", "{36b}", "{20U}"],
    ),
}

# Hard negatives: values that resemble the above but are harmless or handled by the regexes.
NEGATIVE_TEMPLATES = [
    *(
        "{1d}",
        "{2d}",
        "{3d}",
        "{4d}",
        "{9d}",
        "{16d}",
        "{3d} {n}",
        "{2d} {N} {N}",
        "{3d},{3d}",
    ),
    *(
        "{4d}-{2d}-{2d}",
        "on {2d}/{2d}/{4d}",
        "{2d}.{2d}.{4d}",
        "on {2d} {N} {4d}",
        "{2d}:{2d}",
    ),
    *(
        "version {1d}.{1d}",
        "({4d})",
        "pages {3d}-{3d}",
        "${2d}.{2d}",
        "{4d}-{4d}",
        "{2d}%",
    ),
    *(
        "the {N} {N} {N}",
        "{N} {N}",
        "{N}: {N}",
        "by {N} {N}",
        "is {N}",
        "at {n} {n}",
        "at {N}",
    ),
    *(
        "commit {40x}",
        "sha256 {64x}",
        "{4U}-{2U}",
        '{n} = "{n}"',
        "{n}({n})",
        "[{n}]",
        "{n}{n}{n}",
    ),
    *(
        "www.{n}.com",
        "{n}.{2d}@{n}{1d}.{n}.com",
        "{3d}.{2d}.{3d}.{1d}",
        "{2d}.{3d}.{3d}.{3d}",
    ),
    *(
        "{4d} {4d} {4d} {4d}",
        "the street",
        "the name",
        "a token of",
        "dear {n}",
        "{N}{n}{n}{n}",
    ),
]

_COMMON_WORDS = (
    "the of and to a in is it at on by der die und am de la le les et el en y".split()
)
_ALPHABETS = {
    "d": string.digits,
    "U": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
}
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


def generate_examples(
    spark: SparkSession, n_rows: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows of filler text, about half with one labelled PII value."""
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)})
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_line(rng) for _ in range(n_rows)], schema)
    )


def _generate_line(rng: random.Random) -> dict:
    noise = rng.choice([""] * 12 + [" |", "!!", "***", " -"])
    before = _generate_filler(rng, noise)
    after = _generate_filler(rng, noise)
    if rng.random() < 0.1:
        return {"text": before + _generate_repetitive_text(rng) + after, "spans": []}
    if rng.random() < 0.5:
        negative = _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng) + rng.choice(
            [noise, noise, ".", ","]
        )
        return {"text": f"{before}{negative} {after}", "spans": []}
    kind = rng.choice([*PII_TEMPLATES, "name", "address"])
    prefix, template = map(rng.choice, PII_TEMPLATES[kind])
    value = _fill_template(template, rng)
    start = len(before + prefix)
    suffix = '"' if prefix.endswith('"') else rng.choice([noise, noise, ".", ","])
    if not suffix:
        after = after.lower()
    return {
        "text": f"{before}{prefix}{value}{suffix} {after}",
        "spans": [{"kind": kind, "start": start, "end": start + len(value)}],
    }


def _generate_filler(rng: random.Random, noise: str) -> str:
    text, is_sentence_start = "", rng.random() < 0.5
    for _ in range(rng.randrange(7)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else _word(rng)
        punctuation = rng.choice([""] * 7 + [",", ".", "."])
        text += (
            f"{word.capitalize() if is_sentence_start else word}{punctuation}{noise} "
        )
        is_sentence_start = punctuation == "."
    return text.upper() if rng.random() < 0.05 else text


def _generate_repetitive_text(rng: random.Random) -> str:
    """Generate a title-case heading or spam-like repeated words."""
    if rng.random() < 0.3:
        return (_generate_filler(rng, "") + _generate_filler(rng, "")).title()
    words = _generate_filler(rng, "").split()[:2] or [_word(rng).capitalize()]
    return "".join(f"{word} " * rng.randint(2, 12) for word in words)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        size, kind = match.groups()
        if size:
            return "".join(rng.choices(_ALPHABETS[kind], k=int(size)))
        return _word(rng).capitalize() if kind == "N" else _word(rng)

    return re.sub(r"\{(\d*)(\w)\}", expand_placeholder, template)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
