import math

import pytest

from cellworks.operators.pairs import count_bigrams, find_collocations
from cellworks.operators.search import (
    rank_files_by_bm25,
    extract_keywords,
    find_lines_with_all_words,
    build_postings,
)
from tests.support import dictionary, frame, rows, texts

LARGE_OFFSET = 2**33


@pytest.fixture
def lines(spark):
    records = [
        *[(1, 0, "数据仓库 Spark spark")] * 30,
        (1, LARGE_OFFSET, "spark"),
        (2, 0, "sparkle 数据"),
        (3, 0, None),
    ]
    return frame(spark, records, "file_id BIGINT, byte_offset BIGINT, line STRING")


@pytest.fixture(scope="module")
def terms(spark):
    return dictionary(spark, ["数据", "仓库"])


def searches(spark, *phrases):
    return frame(spark, list(enumerate(phrases)), "search_id BIGINT, phrase STRING")


def test_postings_deduplicate_lines_and_aggregate_across_file_blocks(
    lines, terms, either_plan
):
    assert rows(build_postings(lines, terms)) == [
        ("spark", 1, 3, 2, 0),
        ("sparkle", 2, 1, 1, 0),
        ("仓库", 1, 1, 1, 0),
        ("数据", 1, 1, 1, 0),
        ("数据", 2, 1, 1, 0),
    ]


def test_matching_line_must_contain_all_query_tokens(spark, lines, terms, either_plan):
    queries = searches(
        spark, "ＳＰＡＲＫ数据", "spark spark", "spark unknown", "!", None
    )
    result = find_lines_with_all_words(lines, queries, terms)
    assert rows(result) == [(0, 1, 0), (1, 1, 0), (1, 1, LARGE_OFFSET)]


def test_bm25_ranks_shorter_file_first_on_equal_term_frequency(
    spark, lines, terms, either_plan
):
    def score(length):
        return pytest.approx(
            math.log(1.2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * length / 3.5))
        )

    result = rank_files_by_bm25(lines, searches(spark, "数据"), terms)
    assert rows(result) == [(0, 1, 2, score(2)), (0, 2, 1, score(5))]


def test_keywords_are_ranked_by_tf_idf(lines, terms, either_plan):
    assert rows(extract_keywords(lines, terms, k=1)) == [
        (1, 1, "spark", pytest.approx(3 * math.log(2))),
        (2, 1, "sparkle", pytest.approx(math.log(2))),
    ]


def test_collocations_allow_only_spaces_between_words(spark, terms, either_plan):
    samples = ["big data", "big \N{IDEOGRAPHIC SPACE}data", "big, data", "big数据"]
    collocations = find_collocations(
        count_bigrams(texts(spark, samples), "text", terms), min_count=2
    )
    assert rows(collocations) == [("big", "data", 2, pytest.approx(2 * 8 / (4 * 3)))]
