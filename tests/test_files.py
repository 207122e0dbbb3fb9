import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellworks.jobs.files import count_words_per_folder, merge_text_files
from cellworks.jobs.reassembly import reassemble_files
from cellworks.sources import files
from cellworks.sources.files import copy_files, list_files, write_files
from cellworks.sources.filesystem import Location
from cellworks.sources.raw_lines import read_raw_lines
from cellworks.sources.text import read_lines, read_written_lines, write_lines_if_absent
from tests.support import dictionary, frame, lay_out, rows, texts

ROOT = "_the root %20 文"

# The malformed bytes are synthetic test data.
TREE = {
    "a.txt": b"x\r\ny\rz\n\nw",
    "sub/b %20+.txt": b"\xef\xbb\xbfb\xfe\xfe\xe6\x95\n",
    "sub/deep/c:[1].txt": "数据\x0b\x85c\n".encode(),
    "007/only a mark": b"\xef\xbb\xbf",
    "007/z": b"x",
    "empty.txt": b"",
    "_meta": b"hidden\n",
    "_k=v/d": b"hidden\n",
    "sub/.hidden/e": b"hidden\n",
}


@pytest.fixture
def tree(tmp_path):
    (tmp_path / ROOT / "hollow").mkdir(parents=True)
    return lay_out(tmp_path / ROOT, TREE)


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_read_lines_reads_directory_recursively(spark, tree):
    assert rows(read_lines(spark, tree)) == [
        ("007/z", "x"),
        *(("a.txt", line) for line in ("", "w", "x", "y", "z")),
        ("sub/b %20+.txt", "b" + "\N{REPLACEMENT CHARACTER}" * 3),
        ("sub/deep/c:[1].txt", "数据\x0b\x85c"),
    ]


def test_read_lines_accepts_single_file_or_glob(spark, tree):
    assert (
        rows(read_lines(spark, f"{tree}/007/z"))
        == rows(read_lines(spark, f"{tree}/0*"))
        == [("z", "x")]
    )


@pytest.mark.parametrize("entries_per_task", [0, 9, 100])
def test_list_files_includes_hidden_and_empty_files(spark, tree, entries_per_task):
    expected = sorted(
        (path, path.split("/")[-1], len(content)) for path, content in TREE.items()
    )
    assert rows(list_files(spark, tree, entries_per_task)) == expected


def test_read_lines_treats_special_suffixes_as_plain_text(spark, tmp_path):
    visible_paths = ["a/y.txt._COPYING_", "b._COPYING_/n", "a/n.gz", "n.BZ2", "plain"]
    hidden_paths = ["_spark_metadata/0", "a/_n.gz", ".b/n._COPYING_"]
    root = lay_out(
        tmp_path / "t,[1]",
        dict.fromkeys(visible_paths + hidden_paths, b"\xef\xbb\xbfx\r\ny"),
    )
    assert rows(read_lines(spark, root)) == sorted(
        (path, line) for path in visible_paths for line in "xy"
    )
    assert rows(read_lines(spark, f"{root}/a/n.gz")) == [("n.gz", "x"), ("n.gz", "y")]


def test_read_lines_decompresses_when_enabled(spark, tmp_path):
    root = lay_out(tmp_path, {"a.gz": gzip.compress(b"x"), "b._COPYING_": b"y"})
    assert rows(read_lines(spark, root, decompress=True)) == [
        ("a.gz", "x"),
        ("b._COPYING_", "y"),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 1000])
def test_read_raw_lines_is_independent_of_chunk_size(spark, tree, chunk_bytes):
    visible_files_df = list_files(spark, tree).where(
        ~F.col("file_path").rlike("(^|/)[_.]")
    )
    lines_df = read_raw_lines(visible_files_df, Location(spark, tree), chunk_bytes)
    assert rows(lines_df) == rows(read_lines(spark, tree))


def test_path_with_glob_characters_is_read_literally(spark, tmp_path):
    lay_out(tmp_path, {"c[1]/a": b"mine", "c1/a": b"other", "c2/a": b"other"})
    for reader in (read_lines, read_written_lines):
        assert rows(reader(spark, f"{tmp_path}/c[1]")) == [("a", "mine")]
    with pytest.raises(AnalysisException):
        read_written_lines(spark, f"{tmp_path}/c[2]")


def test_list_files_distributes_large_directories_across_tasks(spark, tmp_path):
    root = lay_out(tmp_path, {f"{n % 5}/{n}": b"" for n in range(3000)})
    listing_df = list_files(spark, root).withColumn("task", F.spark_partition_id())
    files_per_task = [
        count for _, count in listing_df.groupBy("task").count().collect()
    ]
    assert sum(files_per_task) == 3000 and max(files_per_task) <= 1200


def test_large_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ENTRIES_PER_BATCH", 100)
    lay_out(tmp_path, {str(n): b"" for n in range(250)})
    batches = files._walk_partition(
        tmp_path.as_uri(), 10, [pa.record_batch({"file_path": [""]})]
    )
    assert [len(batch) for batch in batches] == [100, 100, 50]


def test_list_files_accepts_single_file(spark, tree):
    assert rows(list_files(spark, f"{tree}/a.txt")) == [("a.txt", "a.txt", 9)]


@pytest.mark.parametrize("reader", [list_files, read_lines])
def test_empty_or_missing_path_raises(spark, tmp_path, reader):
    with pytest.raises(ValueError):
        reader(spark, "")
    with pytest.raises((FileNotFoundError, AnalysisException)):
        reader(spark, str(tmp_path / "missing"))


def test_copy_is_exact_and_leaves_identical_and_unrelated_files(spark, tree, tmp_path):
    target = lay_out(tmp_path / "copy", {"_meta": TREE["_meta"], "own": b"mine"})
    report_df = copy_files(spark, tree, target)
    assert rows(report_df.where("NOT copied").select("file_path")) == [("_meta",)]
    assert read_files(tmp_path / "copy") == {**TREE, "own": b"mine"}


@pytest.mark.parametrize("present", [TREE["a.txt"][:4], TREE["a.txt"][::-1]])
def test_copy_fails_when_target_content_differs(spark, tree, tmp_path, present):
    with pytest.raises(Exception, match="a.txt exists with other content"):
        copy_files(spark, tree, lay_out(tmp_path / "copy", {"a.txt": present}))
    assert (tmp_path / "copy/a.txt").read_bytes() == present


def test_single_file_is_copied_into_target_directory(spark, tree, tmp_path):
    copy_files(spark, f"{tree}/a.txt", str(tmp_path / "copy"))
    assert read_files(tmp_path / "copy") == {"a.txt": TREE["a.txt"]}
    assert [path.name for path in (tmp_path / "copy").iterdir()] == ["a.txt"]


@pytest.mark.parametrize("name", ["../escape", "/absolute", "a//b"])
def test_write_files_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(Exception, match="not a path below the folder"):
        write_files(
            frame(spark, [(name, b"")], "file_path STRING, raw_bytes BINARY"),
            str(tmp_path / "t"),
        )
    assert read_files(tmp_path) == {}


def test_write_lines_round_trips_and_skips_existing_output(spark, tmp_path):
    lines = ["\N{BOM}first", "\N{BOM}", "", ' "quoted"\t', "😀", "😀"]
    path = str(tmp_path / "a" / "b")
    assert write_lines_if_absent(texts(spark, lines).coalesce(1), "text", path)
    assert not write_lines_if_absent(texts(spark, ["other"]), "text", path)
    assert [line for (line,) in rows(read_lines(spark, path).select("line"))] == sorted(
        lines
    )


def test_write_lines_fails_on_null_and_allows_retry(spark, tmp_path):
    with pytest.raises(Exception, match="null line"):
        write_lines_if_absent(
            texts(spark, ["a", None]).repartition(2), "text", str(tmp_path / "out")
        )
    assert write_lines_if_absent(texts(spark, ["a"]), "text", str(tmp_path / "out"))


def test_words_are_counted_per_top_level_folder(spark, tree):
    counts_df = count_words_per_folder(spark, tree, dictionary(spark, ["数据"]))
    assert rows(counts_df) == [
        *(("", word, 1) for word in "wxyz"),
        ("007", "x", 1),
        *(("sub", word, 1) for word in ("b", "c", "数据")),
    ]


def test_merge_keeps_all_lines_and_leaves_existing_files_unchanged(
    spark, tree, tmp_path
):
    output = tmp_path / "merged"
    report = rows(merge_text_files(spark, tree, str(output)))
    assert report == [("", 1, 5, 9), ("007", 1, 1, 2), ("sub", 2, 2, 22)]
    assert sorted(path.stat().st_size for path in output.rglob("part-*")) == [2, 9, 22]
    assert rows(read_lines(spark, str(output)).select("line")) == rows(
        read_lines(spark, tree).select("line")
    )
    before = read_files(output)
    with pytest.raises(FileExistsError):
        merge_text_files(spark, tree, str(output))
    assert read_files(output) == before and read_files(tmp_path / ROOT) == TREE


def test_merge_preserves_bom_in_first_line_content(spark, tmp_path):
    bom_content = "\N{BOM}\N{BOM}a\n\N{BOM}b\nc".encode()
    root = lay_out(
        tmp_path / "in",
        {"x/1": bom_content, "y/1": bom_content, "z/1": b"c\n" + bom_content},
    )
    merge_text_files(spark, root, str(tmp_path / "out"))
    merged_df = read_lines(spark, str(tmp_path / "out"))
    assert rows(merged_df.select("line")) == rows(
        read_lines(spark, root).select("line")
    )


def test_reassembly_orders_lines_across_segments_and_skips_existing_files(
    spark, tmp_path, either_plan
):
    records = [
        (1, 2**40, "last"),
        (1, 9, ""),
        (1, 2**20, "a\r"),
        (1, 0, "数"),
        (1, 4, None),
    ] * 2
    records += [(2, 0, None), (3, 0, "new")]
    lines_df = frame(spark, records, "file_id BIGINT, byte_offset BIGINT, line STRING")
    report_df = reassemble_files(lines_df, lay_out(tmp_path, {"3.txt": b"old"}))
    expected = {"1.txt": "数\n\na\r\nlast\n".encode(), "2.txt": b"", "3.txt": b"old"}
    assert read_files(tmp_path) == expected
    assert rows(report_df) == [
        (
            file_id,
            len(content),
            hashlib.sha256(content).hexdigest().upper(),
            file_id < 3,
        )
        for file_id, content in enumerate(expected.values(), 1)
    ]
