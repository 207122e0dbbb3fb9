import pytest

from cellworks.jobs.outcome import run_job
from cellworks.jobs.word_count import (
    increment_counts,
    count_to_table,
    write_word_counts,
)
from cellworks.sources.tables import CellTable
from cellworks.sources.text import read_key_values
from tests.support import dictionary, frame, lay_out, rows


@pytest.fixture(scope="module")
def terms(spark):
    return dictionary(spark, ["数据"])


def test_text_output_is_sorted_across_files_and_never_overwritten(
    spark, terms, tmp_path, large_data_plans
):
    numbers = [str(number) for number in range(300)]
    source = lay_out(
        tmp_path / "in", {"a": "b 数据 É b".encode(), "b": " ".join(numbers).encode()}
    )
    output = tmp_path / "out"
    write_word_counts(spark, source, str(output), terms)
    with pytest.raises(FileExistsError):
        write_word_counts(spark, f"{source}/a", str(output), terms)
    parts = sorted(output.glob("part-*"))
    expected = [
        *((number, "1") for number in sorted(numbers)),
        ("b", "2"),
        ("é", "1"),
        ("数据", "1"),
    ]
    assert len(parts) > 1
    assert "".join(part.read_text("utf-8") for part in parts) == "".join(
        f"{k}\t{v}\n" for k, v in expected
    )
    assert rows(read_key_values(spark, str(output))) == expected


def test_count_table_is_overwritten_only_on_success(spark, terms, tmp_path):
    source = lay_out(tmp_path / "in", {"1": b"b c", "2": b"b a b"})
    table = CellTable(spark, f"{tmp_path}/t")
    count_to_table(f"{source}/1", table, terms, ts=9)
    count_to_table(f"{source}/2", table, terms, ts=1)
    assert not run_job(count_to_table, f"{source}/missing", table, terms).succeeded
    assert rows(table.read()) == [("a", "f", "c", 1, "1"), ("b", "f", "c", 1, "2")]


def test_increment_counts_is_idempotent(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "t"))

    def increment(ts, **counts):
        increment_counts(
            frame(spark, counts.items(), "word STRING, cnt BIGINT"), table, ts
        )

    increment(1, a=2**31, b=1)
    increment(2, a=1, c=5)
    increment(2, a=1, c=5)
    with pytest.raises(ValueError):
        increment(1, a=2**31, b=1)
    assert rows(table.read().select("row_key", "ts", "value")) == [
        ("a", 1, "2147483648"),
        ("a", 2, "2147483649"),
        ("b", 1, "1"),
        ("c", 2, "5"),
    ]
