"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellworks.llm.queries import DOCUMENT_SCHEMA
from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "It's 3.14, isn't it?  They'll say 'tis so.\n\nNext  ",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>s <|endof",
    "Größe çà ñ   　 数据仓库 😀👩‍👩‍👧 é  x \x00 \x85y",
    "a" * 3001,
    " " * 700 + "x",
    "ab " * 2000,
    "1234567890" * 150,
]


def random_prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, records):
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(records)
    ]
    padded = [(*row, None, None)[:4] for row in rows]
    return frame(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENT_SCHEMA
    )


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with those an operator creates."""
    return docs.withColumns({name: F.lit("clash") for name in names})


def sort_records(records):
    return sorted(
        map(tuple, records), key=lambda row: [(v is not None, v) for v in row]
    )


def connected_components(ids, edges):
    """Map each id to its component's smallest id by propagating labels until convergence."""
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
