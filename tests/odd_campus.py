"""A small campus dataset with low-cardinality values, so ties, collisions and nulls are common.

All names, addresses and corrupted bytes are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from cellworks.queries.campus import JANUARY_1, JULY_1, JUNE_1, MARCH_1, MAY_1

UNSPACED_CHARS = "甲乙丙一三千个克の한"
OTHER_CHARS = "aAzÉ×ß７7０0.,-@_+ａＺ．  \N{IDEOGRAPHIC SPACE}。😀𠀀\t\x01" + chr(
    0xE001
)
KEYS = ["", "a", "b", "c", "a_b", "b_c", "_", "A", "a ", "é", "😀", "ｚ", "guest"]
VALUES = [
    "",
    "a",
    "b",
    "a_b",
    "a_",
    "_",
    "null",
    "7",
    "-007",
    "7\n",
    "７",
    "1" * 13,
    "000-0000-0000",
]
TIMESTAMPS = [-1, 0, 1, JANUARY_1 - 1, JANUARY_1, MARCH_1, JUNE_1, JULY_1, 2**62]
BYTES = [
    b"",
    b"\0",
    b"\0\0",
    b"_",
    b"\x80",
    b"\xff_",
    b"12",
    b"\\x41",
    b"%41+",
    b"\t\n",
    b"\xe6\x95",
]
COLUMNS = [
    *(
        ("information", q)
        for q in ("name", "city", "city", "major", "email", "phone", "remark", "")
    ),
    *(("activity", q) for q in ("name", "city", "visits")),
    ("score", "c101"),
]
FILE_NAMES = [
    "a.txt",
    "_a",
    ".a",
    "_k=v",
    "k=v:w",
    "a b+%20#?",
    "[1]{2}*",
    "文",
    "a\\b",
    "_metadata",
]
EDGE_CASE_PATHS = [
    "x/y._COPYING_",
    "z._COPYING_/n",
    "x/n.gz",
    "n.ZST",
    "_spark_metadata/n.txt",
]
FILE_CONTENT_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"\xef\xbb\xbf",
    b"\xfe",
    b"\xe6\x95",
    b"ab",
    "甲乙".encode(),
]

TIME = pa.timestamp("us", "UTC")
TEXT, LONG = pa.string(), pa.int64()


def random_text(rng, max_fragments=12):
    return "".join(
        "".join(
            rng.choices(rng.choice([UNSPACED_CHARS, OTHER_CHARS]), k=rng.randint(1, 6))
        )
        for _ in range(rng.randint(0, max_fragments))
    )


def random_terms(rng, count):
    return [
        "".join(rng.choices(UNSPACED_CHARS, k=rng.choice([1, 2, 2, 2, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def random_cells(seed, count=600):
    rng = random.Random(seed)
    keys = ["hot"] * 30 + [f"k{i}" for i in range(60)]
    return [
        (
            rng.choice(keys),
            "f",
            rng.choice(["", "q"]),
            rng.randint(-40, 40),
            rng.choice(["", "a", "b"]),
        )
        for _ in range(count)
    ]


def write(output_dir, seed=0, empty=False):
    for name, (schema, records) in _generate_tables(random.Random(seed)).items():
        row_dicts = [] if empty else [dict(zip(schema, record)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_tables(rng):
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp():
        millis = rng.choice([0, MAY_1, MAY_1, JUNE_1])
        offset = timedelta(milliseconds=millis, microseconds=rng.choice([-1, 0, 1500]))
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + offset

    def shuffle_with_duplicates(records):
        return rng.sample(records + records[::4], k=len(records) + len(records[::4]))

    def make_cell_table(data_type, keys, columns, values, count):
        schema = {
            "row_key": data_type,
            "family": TEXT,
            "qualifier": TEXT,
            "ts": LONG,
            "value": data_type,
        }
        pick = rng.choice
        records = [
            (pick(keys), *pick(columns), pick(TIMESTAMPS), pick(values))
            for _ in range(count)
        ]
        return schema, shuffle_with_duplicates(records)

    def random_put_cell():
        fields = [
            *rng.choice(COLUMNS + [("Score", "x")]),
            rng.choice([None, *TIMESTAMPS]),
            rng.choice(VALUES),
        ]
        if rng.random() < 0.1:
            fields[rng.randrange(4)] = None
        return None if rng.random() < 0.03 else tuple(fields)

    def random_key():
        return maybe_null(rng.choice(KEYS))

    def random_value():
        return maybe_null(rng.choice(VALUES[:6]))

    lines = [random_text(rng) for _ in range(150)] + [
        "a\rb",
        "甲\n乙\r",
        "\N{BOM}first",
    ] * 3
    terms = random_terms(rng, 40) + ["", None, "甲 ", "a", "个", "千克", "克"]
    paths = {
        "/".join(rng.choices(FILE_NAMES, k=rng.randint(1, 3))) + "~" for _ in range(60)
    }
    put_cells_type = pa.list_(
        pa.struct({"family": TEXT, "qualifier": TEXT, "ts": LONG, "value": TEXT})
    )
    student = make_cell_table(TEXT, KEYS, COLUMNS, VALUES, 500)
    for row_key, city, name in (("y_z", "a", "b"), ("z", "a_y", ""), ("_z", "a", "y")):
        student[1].extend(
            [
                (row_key, "information", "city", 1, city),
                (row_key, "information", "name", 1, name),
            ]
        )
    return {
        "text_lines": (
            {
                "file_id": LONG,
                "byte_offset": LONG,
                "line": TEXT,
                "channel": TEXT,
                "written_at": TIME,
            },
            shuffle_with_duplicates(
                [
                    (
                        rng.randrange(30),
                        offset,
                        maybe_null(line),
                        random_value(),
                        maybe_null(random_timestamp()),
                    )
                    for offset, line in enumerate(lines)
                ]
            ),
        ),
        "text_files": (
            {"file_path": TEXT, "modified_at": TIME, "raw_bytes": pa.binary()},
            [
                (
                    p,
                    random_timestamp(),
                    b"".join(rng.choices(FILE_CONTENT_FRAGMENTS, k=rng.randint(0, 6))),
                )
                for p in sorted(paths)
            ]
            + [
                (p, datetime.now(timezone.utc), b"".join(FILE_CONTENT_FRAGMENTS))
                for p in EDGE_CASE_PATHS
            ],
        ),
        "documents": (
            {"doc_id": LONG, "text": TEXT},
            [(n, maybe_null(t)) for n, t in enumerate(lines)],
        ),
        "lexicon": (
            {"term": TEXT, "kind": TEXT, "origin": TEXT},
            [
                (
                    term,
                    rng.choice(["word", "word", "unit", "Word"]),
                    rng.choice(["base", "user"]),
                )
                for term in shuffle_with_duplicates(terms)
            ],
        ),
        "searches": (
            {"search_id": LONG, "phrase": TEXT},
            [(search_id, maybe_null(random_text(rng, 1))) for search_id in range(40)],
        ),
        "fs_entries": (
            {
                "entry_id": LONG,
                "parent_id": LONG,
                "entry_name": TEXT,
                "is_directory": pa.bool_(),
                "size_bytes": LONG,
            },
            [
                (
                    n,
                    maybe_null(n + rng.randint(-6, 1)),
                    rng.choice(KEYS),
                    rng.random() < 0.7,
                    maybe_null(2**40),
                )
                for n in range(200)
            ],
        ),
        "student": student,
        "cstudent": make_cell_table(
            TEXT, KEYS[3:] + ["only here"], COLUMNS, VALUES, 300
        ),
        "card_cells": make_cell_table(
            pa.binary(),
            BYTES,
            [("card", "reader"), ("card", "é\t"), ("", "")],
            BYTES,
            80,
        ),
        "student_puts": (
            {
                "put_id": LONG,
                "arrived_at": TIME,
                "row_key": TEXT,
                "cells": put_cells_type,
            },
            shuffle_with_duplicates(
                [
                    (
                        i - 20,
                        random_timestamp(),
                        random_key(),
                        maybe_null(
                            [random_put_cell() for _ in range(rng.randint(0, 3))]
                        ),
                    )
                    for i in range(300)
                ]
            ),
        ),
        "roster": (
            {
                "student_key": TEXT,
                "updated_at": TIME,
                "full_name": TEXT,
                "city": TEXT,
                "birth": pa.date32(),
                "visits": pa.int32(),
                "remark": TEXT,
            },
            [
                (
                    random_key(),
                    maybe_null(random_timestamp()),
                    random_value(),
                    random_value(),
                    maybe_null(date(999, 1, 2)),
                    maybe_null(-3),
                    random_value(),
                )
                for _ in range(80)
            ],
        ),
        "read_requests": (
            {
                "request_id": LONG,
                "kind": TEXT,
                "row_key": TEXT,
                "stop_key": TEXT,
                "city": TEXT,
                "full_name": TEXT,
            },
            [
                (
                    request_id,
                    rng.choice(["get", "scan", "lookup", "prefix", "GET"]),
                    random_key(),
                    random_key(),
                    random_value(),
                    random_value(),
                )
                for request_id in range(600)
            ],
        ),
    }
