import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from cellworks.llm import queries
from cellworks.llm.records import (
    CorruptRecordError,
    RecordSet,
    frame_record,
    read_record,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    random_prose,
    add_conflicting_columns,
)
from tests.support import rows, read_table_rows

RECORDS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, random_prose(0, 30_000)),
    (None, "no id"),
    (40, "twice"),
    (40, "twice"),
    (40, "same id"),
]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def stored(spark, codec, tmp_path, large_data_plans):
    record_set = RecordSet(spark, str(tmp_path / "set [1]"))
    record_set.write(
        add_conflicting_columns(documents(spark, RECORDS), "tokens", "start", "shard"),
        codec,
        2,
    )
    return record_set


def test_frame_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 1, 2, 5, 65_535)
    expected = length + masked_crc(length) + payload + masked_crc(payload)
    assert frame_record(7, np.array([5, 65_535])) == expected


@pytest.mark.parametrize("ids", [[], [0], [65_536, 3], [2**31 - 1]])
def test_frame_round_trip(ids):
    doc_id, actual_ids = read_record(
        io.BytesIO(frame_record(None, np.array(ids, np.int32)))
    )
    assert (doc_id, actual_ids.tolist()) == (None, ids)


def test_detects_corruption_or_truncation_at_any_offset():
    frame = frame_record(1, np.arange(5))
    for offset in range(len(frame)):
        bit_flipped = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for corrupted in (bit_flipped, frame[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_doc_id_order(stored, ids_of):
    sorted_records = sort_records(
        (doc_id, zlib.crc32((text or "").encode()), text) for doc_id, text in RECORDS
    )
    encoded = [(doc_id, [*ids_of(text), 2]) for doc_id, _, text in sorted_records]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, serialize_token_ids(ids), start)
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert stored.shards().count() > 1
    assert rows(stored.read()) == sort_records(expected)


def test_shuffled_read_returns_each_record_once(stored):
    first, same_seed, other_seed = (
        stored.read_shuffled(seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed == sorted(first, key=lambda row: row.draw)
    assert [row[:2] for row in first] != [row[:2] for row in other_seed]
    assert sort_records(row[:2] for row in first) == rows(stored.read().drop("start"))


def test_ignores_orphan_files_from_failed_write(stored, tmp_path):
    before = rows(stored.read())
    (tmp_path / "set [1]" / "shard-000000-lost.records").write_bytes(b"half a record")
    assert rows(stored.read()) == before


def test_read_fails_on_truncated_shard(stored, tmp_path):
    shard = min((tmp_path / "set [1]").glob("*.records"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="checksum"):
        stored.read().collect()


def test_committed_record_set_is_not_overwritten(spark, codec, tmp_path):
    record_set = RecordSet(spark, str(tmp_path / "empty"))
    record_set.write(documents(spark, []), codec)
    with pytest.raises(FileExistsError):
        record_set.write(documents(spark, ["more"]), codec)
    assert rows(record_set.read()) == rows(record_set.read_shuffled(0)) == []


def test_query_matches_reference_tokenizer(spark, medium_dir, ids_of):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(medium_dir, "documents")
    )
    encoded = [(doc_id, [*ids_of(text), 2]) for doc_id, text in docs]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert rows(queries.token_records(spark, medium_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
