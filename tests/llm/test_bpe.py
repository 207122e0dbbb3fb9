import hashlib
import os
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.llm import bpe, queries
from cellworks.llm import codec as codec_module
from cellworks.llm.codec import BpeCodec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    random_prose,
    add_conflicting_columns,
)
from tests.support import frame, rows, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　'.,<|>_aZ09éß数😀",
    *(
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "the",
        " of",
        "<|endoftext|>",
        "a" * 70,
        "=" * 90,
        "12" * 40,
    ),
]
edge_case_texts = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join) | st.text()
)


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_batch_encoding_matches_per_text_encoding(codec, ids_of, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])] == [
        *map(ids_of, texts)
    ]
    assert codec.decode(ids, offsets) == texts


@settings(max_examples=400, deadline=None)
@given(edge_case_texts, st.integers(1, 8), st.floats(0, 1))
def test_concat_token_ids_matches_full_text_encoding(
    codec, ids_of, fragment, repeats, split_ratio
):
    text = fragment * repeats
    split_at = int(len(text) * split_ratio)
    left = codec.encode_text(text[:split_at])
    right = codec.encode_text(text[split_at:])
    assert list(bpe.concat_token_ids(left, right, codec)) == ids_of(text)


def test_concat_token_ids_reencodes_only_small_window_for_prose(ids_of):
    codec, text = BpeCodec(), random_prose(1, 3000)
    left = codec.encode_text(text[:7001])
    right = codec.encode_text(text[7001:])
    codec.encode_text = Mock(wraps=codec.encode_text)
    assert list(bpe.concat_token_ids(left, right, codec)) == ids_of(text)
    assert sum(len(*call.args) for call in codec.encode_text.call_args_list) < 1000


def test_full_cache_does_not_affect_encoding(monkeypatch, ids_of):
    monkeypatch.setattr(codec_module, "CACHED_WORDS", 10)
    codec = BpeCodec()
    for text in (random_prose(seed, 50, 40) for seed in range(5)):
        assert list(codec.encode(pa.array([text]))[0]) == ids_of(text)


@pytest.mark.parametrize("leaf_chars", [7, 250, bpe.LEAF_CHARS])
def test_edge_case_rows_round_trip(spark, codec, ids_of, leaf_chars):
    long_text = random_prose(2, 12_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (50, long_text[5:]),
        (None, long_text[:900]),
    ]
    docs = add_conflicting_columns(documents(spark, records), "ids", "tree", "leaf")
    result = bpe.decode(bpe.encode(docs, codec, leaf_chars), codec)
    assert rows(result) == sort_records(
        (doc_id, ids_of(text), text or "") for doc_id, text in records
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, tokenizer):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, high, 40).tolist() for high in (256, 256, 50_257, 60_000)
    ] + [[]]
    encoded = frame(
        spark,
        [(ids, "old") for ids in [*id_lists, None]],
        "ids ARRAY<INT>, text STRING",
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]
    assert [row.text for row in bpe.decode(encoded, codec).collect()] == expected


def test_invalid_utf8_is_replaced_before_encoding(spark, codec):
    # The corrupted bytes are synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62E695' AS STRING) AS text")
    assert (
        bpe.encode(docs, codec, leaf_chars=2, decoded=True).first().text
        == "a\ufffdb\ufffd"
    )


def test_decode_skips_null_token_ids(spark, codec):
    encoded = frame(spark, [([64, None, 65],)], "ids ARRAY<INT>")
    assert bpe.decode(encoded, codec).first().text == "ab"


def test_empty_input_returns_no_rows(spark, codec):
    assert rows(bpe.decode(bpe.encode(documents(spark, []), codec), codec)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_matches_reference_tokenizer(spark, medium_dir, ids_of):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows(queries.bpe_round_trip(spark, medium_dir)) == sorted(
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc in read_table_rows(medium_dir, "documents")
        for ids in [ids_of(doc["text"])]
    )


def test_alphabetic_words_skip_redundant_pretokenization(ids_of):
    codec = BpeCodec()
    text = "Plain words und Wörter très façonnées"
    codec._tokenizer = Mock(wraps=codec._tokenizer)
    assert list(codec.encode(pa.array([text]))[0]) == ids_of(text)
    codec._tokenizer.encode_batch_fast.assert_not_called()


def test_cache_handles_collisions_and_oversized_words(monkeypatch, ids_of):
    monkeypatch.setattr(codec_module, "CACHED_WORDS", 1)
    codec = BpeCodec()
    similar_words = [
        "a" * length + suffix for length in range(21, 26) for suffix in "bc"
    ]
    for word in ["\0", "\0\0", "\1" * 9, "\1" * 10, "×", *similar_words]:
        for _ in range(2):
            assert list(codec.encode(pa.array([word]))[0]) == ids_of(word)


def test_alphabetic_special_token_is_matched_inside_word(tokenizer, tmp_path):
    extended = type(tokenizer).from_str(tokenizer.to_str())
    extended.add_special_tokens(["STOPHERE"])
    extended.save(f"{tmp_path}/extended.json")
    text = "do notSTOPHEREyet"
    ids, _ = BpeCodec(f"{tmp_path}/extended.json").encode(pa.array([text]))
    assert list(ids) == extended.encode(text, add_special_tokens=False).ids
