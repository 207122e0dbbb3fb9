"""Character classes, case folding and regex patterns for tokenization.

Repeated groups use possessive quantifiers: the JVM matches backtracking groups recursively, so a
very long dot-separated token would cause a stack overflow.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellworks.functions.arrays import cumulative_sums

# CJK code point ranges: kana, Han extension A, Han, hangul and Han compatibility forms.
CJK_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
    (0xF900, 0xFAFF),
)
CJK_CHAR_CLASS = "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in CJK_RANGES)
CJK_RUN_PATTERN = f"[{CJK_CHAR_CLASS}]+"
CJK_RUN_WITH_DIGIT_PATTERN = f"[0-9]?+{CJK_RUN_PATTERN}"

# Chinese numerals in their standard, financial and traditional forms.
CHINESE_NUMERALS = "零一二两三四五六七八九十百千万亿壹贰叁肆伍陆柒捌玖拾佰仟萬億兆廿卅"

# Characters that join letters and digits into one mixed token, as in "a@b.io".
CONNECTORS = r"#&+.@_\-"

# Non-ASCII Latin-1 letters.
ACCENTED_CAPITALS = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
ACCENTED_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Full-width characters and their ASCII equivalents.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))

_NUMERAL_PLACEHOLDERS = "".join(
    chr(0xE000 + offset) for offset in range(len(CHINESE_NUMERALS))
)


@dataclass(frozen=True)
class TokenRules:
    """Tokenization rules for an alphabetic script.

    Attributes:
        capitals: the uppercase letters to convert to lowercase.
        patterns: regexes matched independently against the normalized text, so their tokens may
            overlap. None of them matches a space.
    """

    capitals: str
    patterns: tuple[str, ...]

    def fold(self, text: Column | str) -> Column:
        """Normalize full-width forms to ASCII and uppercase to lowercase, preserving length."""
        return F.translate(
            text, FULL_WIDTH + self.capitals, (HALF_WIDTH + self.capitals).lower()
        )


def _build_token_patterns(letters: str) -> tuple[str, str]:
    """Return one regex for words and numbers, and one for mixed tokens that are neither."""
    word = f"[{letters}]++"
    number = "[0-9]++(?:[.,][0-9]++)*+"
    alnum = f"[{letters}{string.digits}]"
    mixed = f"{alnum}++(?:[{CONNECTORS}]++{alnum}++)*+"
    token_start = rf"(?={alnum})(?<!{alnum})(?<![0-9]\.)"
    only_word_or_number = (
        rf"(?:{word}|[0-9]++(?:\.[0-9]++)*+)(?![{CONNECTORS}]*+{alnum})"
    )
    return f"{word}|{number}", f"{token_start}(?!{only_word_or_number}){mixed}"


ASCII = TokenRules(
    string.ascii_uppercase, _build_token_patterns(string.ascii_lowercase)
)
LATIN = TokenRules(
    string.ascii_uppercase + ACCENTED_CAPITALS,
    _build_token_patterns(string.ascii_lowercase + ACCENTED_LETTERS),
)
NO_ALPHABET = TokenRules("", ())
TOKEN_RULES_BY_NAME = {"latin": LATIN, "ascii": ASCII}


@dataclass(frozen=True)
class RegexMatches:
    """Greedy, non-overlapping regex matches in a text column, from left to right."""

    text: Column
    pattern: str

    def words(self) -> Column:
        """Return the matched substrings as an array."""
        return F.regexp_extract_all(self.text, F.lit(self.pattern), 0)

    def ends(self, ignored_chars: str = "") -> Column:
        """Return the end offset of each match in code points, excluding ``ignored_chars``."""

        def count_chars(substring: Column) -> Column:
            return F.length(
                F.translate(substring, ignored_chars, "")
                if ignored_chars
                else substring
            )

        gap_and_match = RegexMatches(self.text, rf"(?s)\G.*?(?:{self.pattern})")
        return cumulative_sums(F.transform(gap_and_match.words(), count_chars))


class NumeralRuns(RegexMatches):
    """Maximal runs of Chinese numerals in a text column.

    The JVM tests the members of a non-contiguous character class one by one. Temporarily swapping
    the numerals with a block of private-use characters reduces the class to a single range, which
    makes matching about ten times faster.
    """

    def __init__(self, text: Column):
        super().__init__(
            _swap_numerals(text),
            f"[{_NUMERAL_PLACEHOLDERS[0]}-{_NUMERAL_PLACEHOLDERS[-1]}]++",
        )

    def words(self) -> Column:
        return F.transform(super().words(), _swap_numerals)


def extract_cjk_runs(text: str) -> Column:
    """Return the maximal runs of CJK characters in a column as an array."""
    return RegexMatches(F.col(text), CJK_RUN_PATTERN).words()


def _swap_numerals(text: Column) -> Column:
    return F.translate(
        text,
        CHINESE_NUMERALS + _NUMERAL_PLACEHOLDERS,
        _NUMERAL_PLACEHOLDERS + CHINESE_NUMERALS,
    )
