import random
from collections import Counter

from cellworks.operators.segmentation import (
    count_longest_matches,
    coverage,
    extract_quantities,
    segment,
)
from tests import brute_force
from tests.odd_campus import random_terms, random_text
from tests.support import dictionary, rows, texts

WORDS = ["数据", "仓库", "数据仓库", "大数据", "数据", None, "", "数据 "]


def test_segment_emits_all_matches_and_unmatched_characters(spark):
    result = segment(
        texts(spark, ["数据仓库和数据", "大数据", "数 据", None]),
        "text",
        dictionary(spark, WORDS),
    )
    assert Counter(rows(result)) == {
        ("数据", True): 3,
        ("仓库", True): 1,
        ("数据仓库", True): 1,
        ("大数据", True): 1,
        ("和", False): 1,
        ("数", False): 1,
        ("据", False): 1,
    }


def test_coverage_counts_each_character_once_and_keeps_groups_without_runs(spark):
    result = coverage(
        texts(spark, ["大数据仓库和的了", "latin", None]),
        "text",
        dictionary(spark, WORDS),
        "id",
    )
    assert rows(result) == [(0, 8, 5, 0.625), (1, 0, 0, None), (2, 0, 0, None)]


def test_extract_quantities_emits_all_matching_units(spark):
    result = extract_quantities(
        texts(spark, ["三千克，3 克，３克"]),
        "text",
        dictionary(spark, units=["千克", "克"]),
    )
    assert rows(result) == [
        ("numeral", "三千"),
        ("unit", "克"),
        ("unit", "克"),
        ("unit", "千克"),
    ]


def test_longest_match_agrees_with_brute_force(spark, either_plan):
    rng = random.Random(3)
    lines = [random_text(rng) for _ in range(500)] + ["甲" * 5001] * 2
    words = {*random_terms(rng, 90), "甲甲"}
    expected = Counter()
    for run in brute_force.UNSPACED_RUN_PATTERN.findall(" ".join(lines)):
        while run:
            token = max(
                (word for word in words if run.startswith(word)),
                key=len,
                default=run[0],
            )
            expected[token] += 1
            run = run[len(token) :]
    counts = count_longest_matches(
        texts(spark, lines), "text", dictionary(spark, words)
    )
    assert dict(counts.collect()) == expected
