import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.functions.text import ASCII, LATIN
from cellworks.operators.classic import classic_word_count
from cellworks.operators.counts import alphabetic_word_count, sum_by_key, word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.mixed_terms import MixedScriptTerms
from cellworks.operators.tokens import tokenize_with_positions
from tests import brute_force
from tests.odd_campus import OTHER_CHARS, UNSPACED_CHARS, random_terms, random_text
from tests.support import dictionary, frame, rows, texts


def collect_located_tokens(spark, lines, words=(), units=(), **options):
    terms = dictionary(spark, words, units)
    return rows(
        tokenize_with_positions(texts(spark, lines), "text", terms, ["id"], **options)
    )


def expected_tokens(lines, words, units):
    return [
        (line_id, *token)
        for line_id, line in enumerate(lines)
        for token in brute_force.tokens(line, words, units)
    ]


@pytest.mark.parametrize(
    ("text", "spelling", "expected"),
    [
        ("Spark spark, SPARK.", LATIN, "spark spark spark"),
        ("Ｓｐａｒｋ\N{IDEOGRAPHIC SPACE}４", LATIN, "spark 4"),
        ("win7 a@b.io", LATIN, "win 7 win7 a b io a@b.io"),
        ("3.14 1,000 1..2", LATIN, "3.14 1,000 1 2 1..2"),
        ("Größe CAFÉ 2×3", LATIN, "größe café 2 3"),
        ("Größe CAFÉ", ASCII, "gr e caf"),
        ("!!! 数据", LATIN, ""),
        (None, LATIN, ""),
    ],
)
def test_alphabetic_tokens(spark, text, spelling, expected):
    counts = alphabetic_word_count(texts(spark, [text]), "text", spelling)
    assert dict(counts.collect()) == Counter(expected.split())


def test_units_match_only_immediately_after_a_number(spark):
    lines = ["三十个和5公斤", "公斤", "5 个", "５个"]
    counts = word_count(
        texts(spark, lines), "text", dictionary(spark, units=["个", "公斤"])
    )
    assert dict(counts.collect()) == Counter(
        "三十 个 和 5 公斤 公 斤 5 个 5 个".split()
    )


def test_spans_matched_by_multiple_rules_are_deduplicated(spark):
    tokens = collect_located_tokens(
        spark, ["5万", "三千", "三千万"], words=["万", "三千"], units=["万"]
    )
    assert tokens == [
        (0, 0, "5"),
        (0, 1, "万"),
        (1, 0, "三千"),
        (2, 0, "三千"),
        (2, 0, "三千万"),
        (2, 2, "万"),
    ]


def test_positions_count_code_points(spark):
    assert collect_located_tokens(spark, ["😀Win7𠀀数据"], words=["数据"]) == [
        (0, 1, "win"),
        (0, 1, "win7"),
        (0, 4, "7"),
        (0, 6, "数据"),
    ]


def test_positions_can_skip_separators(spark):
    assert collect_located_tokens(spark, ["  ab  cd, 数"], ignoring=" ") == [
        (0, 0, "ab"),
        (0, 2, "cd"),
        (0, 5, "数"),
    ]


def test_empty_dictionary_splits_cjk_text_into_single_characters(spark):
    counts = word_count(texts(spark, ["数据数 ok"]), "text", Dictionary.empty(spark))
    assert dict(counts.collect()) == {"数": 2, "据": 1, "ok": 1}


def test_grouping_columns_do_not_collide_with_internal_columns(spark):
    df = frame(spark, [(1, 2, "a 数")], "term INT, pos INT, run STRING")
    counts = word_count(df, "run", dictionary(spark), by=["term", "pos", "run"])
    assert rows(counts) == [(1, 2, "a 数", "a", 1), (1, 2, "a 数", "数", 1)]


def test_random_text_matches_brute_force(spark, either_plan):
    rng = random.Random(1)
    lines = [random_text(rng) for _ in range(1500)] + [None]
    words = set(random_terms(rng, 40))
    units = set(random_terms(rng, 25))
    assert collect_located_tokens(spark, lines, words, units) == expected_tokens(
        lines, words, units
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(
        st.text() | st.text(UNSPACED_CHARS + OTHER_CHARS), min_size=40, max_size=60
    ),
    words=st.sets(st.text(UNSPACED_CHARS + "a ", max_size=4)),
    units=st.sets(st.text(UNSPACED_CHARS, max_size=2)),
)
def test_arbitrary_text_matches_brute_force(spark, lines, words, units):
    assert collect_located_tokens(spark, lines, words, units) == expected_tokens(
        lines, words, units
    )


def test_long_tokens_and_runs_are_not_truncated(spark):
    size = 200_000
    lines = ["a." * size, "1." * size, "哈" * size]
    tokens_df = tokenize_with_positions(
        texts(spark, lines), "text", dictionary(spark, ["哈哈"])
    )
    assert dict(tokens_df.distinct().groupBy("word").count().collect()) == {
        "a": size,
        lines[0][:-1]: 1,
        lines[1][:-1]: 1,
        "哈哈": size - 1,
    }


def test_sum_by_key_exceeds_32_bits(spark):
    weights_df = frame(
        spark,
        [("a", 2**31 - 1), ("a", 1), ("a", None), (None, None)],
        "key STRING, n INT",
    )
    assert rows(sum_by_key(weights_df, "key", "n")) == [
        (None, 0, 0, 1),
        ("a", 2**31, 2, 1),
    ]
    assert rows(sum_by_key(weights_df, "key").select("key", "total")) == [
        (None, 1),
        ("a", 3),
    ]


def test_classic_rules(spark):
    terms = dictionary(spark, ["数据仓库表", "数据", "库表"])
    counts = classic_word_count(
        texts(spark, ["C++ 1,.2 Été", "数据仓库表", None]), "text", terms
    )
    assert dict(counts.collect()) == Counter(
        "c c++ 1,.2 1 2 t 数据仓库表 数据 仓 库表".split()
    )


def test_classic_rules_match_mixed_script_terms(spark):
    counts = classic_word_count(
        texts(spark, ["买t恤", "买t恤"]), "text", dictionary(spark, ["T恤"])
    )
    assert dict(counts.collect()) == {"买": 2, "t": 2, "恤": 2, "t恤": 2}


def test_mixed_script_terms_match_at_every_position(spark, either_plan):
    raw_terms = [
        "T恤",
        "ｔ恤",
        "a一a",
        "卡拉ok厅",
        "É3万",
        "9号",
        "恤",
        "ok",
        "t 恤",
        "",
        None,
    ]
    lines = [
        "买t恤 KIT恤",
        "Ｔ恤",
        "a一A一a",
        "拉ok厅 卡拉OK厅 卡拉ok",
        "é3万" * 3000,
        "t 恤",
        None,
    ]
    terms = MixedScriptTerms(frame(spark, zip(raw_terms), "term STRING"))
    assert rows(terms.count(texts(spark, lines), "text", "id")) == [
        ("9号", 0, 0),
        ("a一a", 2, 1),
        ("t恤", 3, 2),
        ("é3万", 3000, 1),
        ("卡拉ok厅", 1, 1),
    ]


def test_classic_rules_match_brute_force(spark):
    rng = random.Random(2)
    lines = [random_text(rng) for _ in range(500)] * 2
    words = set(random_terms(rng, 150))
    units = set(random_terms(rng, 5))
    expected = Counter()
    for line in lines:
        normalized = brute_force.fold(line, "A-Z")
        spans = brute_force.unspaced_spans(normalized, words, units)
        for pattern in ("[a-z]+", "[0-9]([0-9.,]*[0-9])?", "[a-z0-9][a-z0-9#&+.@_-]*"):
            spans |= brute_force.matches(pattern, normalized)
        cursor = 0
        for start, word in sorted(spans, key=lambda span: (span[0], -len(span[1]))) + [
            (len(line), "")
        ]:
            expected.update(
                "".join(
                    brute_force.UNSPACED_RUN_PATTERN.findall(normalized[cursor:start])
                )
            )
            cursor = start + len(word)
        expected.update(word for _, word in spans)
    counts = classic_word_count(
        texts(spark, lines), "text", dictionary(spark, words, units)
    )
    assert dict(counts.collect()) == expected
