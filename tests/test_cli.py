from datetime import datetime, timezone

import pytest

from cellworks.cli import main
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.sources.tables import CellTable
from tests.support import STUDENT_CELLS, cells, frame, lay_out, rows


@pytest.fixture
def cellworks(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


def read_output_text(output_dir):
    return "".join(
        part.read_text("utf-8") for part in sorted(output_dir.rglob("part-*"))
    )


def test_count_then_index_then_read(cellworks, tmp_path):
    lay_out(
        tmp_path,
        {
            "in/a": "b a b 数据3公斤".encode(),
            "words": "数据 \n".encode(),
            "units": "公斤".encode(),
        },
    )
    assert cellworks("count @in @counts --words @words --units @units") == 0
    assert (
        read_output_text(tmp_path / "counts") == "3\t1\na\t1\nb\t2\n公斤\t1\n数据\t1\n"
    )
    assert cellworks("count @in @counts") == 1
    assert cellworks("count-table @words @wordcount") == 0
    assert cellworks("index @wordcount f:c") == 0
    assert cellworks("read @wordcount_f-c_index f:c @shown") == 0
    assert read_output_text(tmp_path / "shown") == "row = 1_据\t据\nrow = 1_数\t数\n"


def test_table_lifecycle(spark, cellworks, tmp_path, capsys):
    cells(spark, STUDENT_CELLS).write.parquet(f"{tmp_path}/raw")
    put = (1, datetime.now(timezone.utc), "s3", [("information", "city", 500, "Kyiv")])
    frame(spark, [put], PUT_SCHEMA).write.parquet(f"{tmp_path}/log")
    assert cellworks("load @raw @student") == 0
    assert cellworks("index @student information:city,information:name") == 1
    for command in (
        "index @student information:city",
        "apply-puts @log @student @refused --families information,score",
        "repair-index @student information:city",
        "copy @student @copy",
        "export @copy @dump",
        "restore @dump @restored",
        "compact @student",
    ):
        assert cellworks(command) == 0
    assert capsys.readouterr().out.count("/student/write-") == 2
    index = CellTable(spark, f"{tmp_path}/student_information-city_index")
    assert [cell[0] for cell in rows(index.read())] == ["Kyiv_s3", "Oslo_s1", "Oslo_s2"]
    restored, student = (
        CellTable(spark, f"{tmp_path}/{name}") for name in ("restored", "student")
    )
    assert rows(restored.read()) == rows(student.read_latest())


def test_file_commands(spark, cellworks, tmp_path):
    lay_out(tmp_path / "in", {"d/a": b"x\r", "d/.b": b""})
    for command in (
        "copy-files @in @copy",
        "list-files @copy @manifest",
        "merge-files @copy @merged",
    ):
        assert cellworks(command) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/manifest")) == [
        ("d/.b", ".b", 0),
        ("d/a", "a", 2),
    ]
    assert read_output_text(tmp_path / "merged") == "x\n"
    assert cellworks("list-files @missing @nothing") == 1


def test_watch_commands_process_available_data_and_exit(spark, cellworks, tmp_path):
    lay_out(tmp_path / "in", {"a": b"x y x"})
    put = (1, datetime.now(timezone.utc), "z", [("f", "c", None, "7")])
    frame(spark, [put], PUT_SCHEMA).write.parquet(f"{tmp_path}/log")
    assert cellworks("watch-count @in @table @progress1") == 0
    assert cellworks("watch-puts @log @table @refused @progress2 --families f") == 0
    assert cellworks("watch-files @in @lines @progress3") == 0
    stored_df = CellTable(spark, f"{tmp_path}/table").read().select("row_key", "value")
    assert rows(stored_df) == [("x", "2"), ("y", "1"), ("z", "7")]
    assert rows(spark.read.parquet(f"{tmp_path}/lines")) == [("a", "x y x")]


def test_runs_builtin_query_by_name(spark, cellworks, tmp_path, small_dir):
    assert cellworks(f"query scans.largest_rows {small_dir} @result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 100


@pytest.mark.parametrize(
    "command",
    [
        "",
        "query no.such @in @out",
        "count @in",
        "index @student name",
        "read @student f: @out",
    ],
)
def test_invalid_usage_exits_with_code_2(cellworks, command):
    with pytest.raises(SystemExit, match="2"):
        cellworks(command)
