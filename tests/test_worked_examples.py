"""Test the built-in queries against hand-computed results on a small synthetic campus dataset."""

import pytest

from cellworks.queries import indexes, scans, words, writes
from cellworks.queries.campus import JANUARY_1, SCHEMAS
from tests.support import frame, rows

INFO, NEW = "information", JANUARY_1

TABLES = {
    "student": [
        ("b_c", INFO, "city", 1, "a"),
        ("b_c", INFO, "city", 1, "a"),
        ("b_c", INFO, "email", 1, "old"),
        ("b_c", INFO, "email", NEW, ""),
        ("c", INFO, "city", 2, "Z"),
        ("c", INFO, "city", 2, "a_b"),
        ("c", INFO, "email", 3, ""),
        ("c", INFO, "name", 3, "李"),
        ("c", INFO, "remark", 3, "x 数据 x"),
        ("d", INFO, "email", NEW, "old"),
        ("d", INFO, "remark", NEW, "gone"),
        ("d", INFO, "remark", NEW + 1, "X"),
    ],
    "cstudent": [
        ("b_c", INFO, "city", 1, "a"),
        ("b_c", INFO, "email", 1, "old"),
        ("c", INFO, "city", 2, "Z"),
        ("c", INFO, "email", 4, ""),
        ("c", INFO, "name", 3, "李"),
        ("c", INFO, "remark", 3, "x 数据 x"),
        ("d", INFO, "email", NEW, "old"),
        ("e", "score", "", 1, ""),
    ],
    "text_lines": [
        (1, 0, "数据仓库", "news", None),
        (1, 0, "数据仓库", "news", None),
        (1, 20, "B a b b", "news", None),
        (2, 0, "库の𠀀", None, None),
        (2, 20, None, None, None),
    ],
    "lexicon": [
        ("数据", "word", "base"),
        ("数据", "word", "user"),
        ("仓库", "word", "user"),
    ],
}

EXPECTED = {
    scans.column_profile: [
        (INFO, "city", 2, 2 / 3, 2, 0, 3, 1, 2),
        (INFO, "email", 3, 1.0, 4, 2, 3, 1, NEW),
        (INFO, "name", 1, 1 / 3, 1, 0, 3, 3, 3),
        (INFO, "remark", 2, 2 / 3, 3, 0, 10, 3, NEW + 1),
    ],
    scans.largest_rows: [
        ("b_c", 2, 4, 2, 4 * (3 + 11 + 8) + 18 + 5),
        ("c", 1, 5, 4, 5 * (1 + 11 + 8) + 23 + 17),
        ("d", 3, 3, 2, 3 * (1 + 11 + 8) + 17 + 8),
    ],
    scans.duplicate_values: [("email", "", 2, "b_c", "c")],
    scans.cells_to_nested_rows: [
        ("b_c", 2, [(INFO, "city", 1, "a"), (INFO, "email", NEW, "")]),
        (
            "c",
            4,
            [
                (INFO, "city", 2, "a_b"),
                (INFO, "email", 3, ""),
                (INFO, "name", 3, "李"),
                (INFO, "remark", 3, "x 数据 x"),
            ],
        ),
        ("d", 2, [(INFO, "email", NEW, "old"), (INFO, "remark", NEW + 1, "X")]),
    ],
    writes.verify_copy: [
        ("b_c", INFO, "email", "target_older", NEW, "", 1, "old"),
        ("c", INFO, "city", "value_differs", 2, "a_b", 2, "Z"),
        ("c", INFO, "email", "target_newer", 3, "", 4, ""),
        ("d", INFO, "remark", "only_source", NEW + 1, "X", None, None),
        ("e", "score", "", "only_target", None, None, 1, ""),
    ],
    writes.snapshot_as_of: [
        ("b_c", INFO, "city", 1, "a"),
        ("b_c", INFO, "email", 1, "old"),
        ("c", INFO, "city", 2, "a_b"),
        ("c", INFO, "email", 3, ""),
        ("c", INFO, "name", 3, "李"),
        ("c", INFO, "remark", 3, "x 数据 x"),
    ],
    indexes.incomplete_index_rows: [
        ("b_c", "information:major,information:name"),
        ("c", "information:major"),
    ],
    indexes.index_key_collisions: [
        ("information:city", "b_c", "a_b_c", False),
        ("information:city", "c", "a_b_c", True),
    ],
    words.dictionary_change_impact: [("仓", 2, 0), ("仓库", 0, 2), ("库", 3, 1)],
    words.top_words_per_channel: [
        (None, 1, "の", 1, 1 / 2),
        (None, 2, "库", 1, 1 / 2),
        ("news", 1, "b", 3, 3 / 8),
        ("news", 2, "仓库", 2, 2 / 8),
        ("news", 3, "数据", 2, 2 / 8),
        ("news", 4, "a", 1, 1 / 8),
    ],
    words.word_count_of_column: [("x", 3, 2), ("数据", 1, 1)],
    words.character_count: [("の", 1), ("仓", 2), ("库", 3), ("据", 2), ("数", 2)],
}


@pytest.fixture(scope="module")
def campus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, records in TABLES.items():
        frame(spark, records, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, campus_dir, query):
    assert rows(query(spark, campus_dir)) == EXPECTED[query]
