import pyarrow as pa
import pytest

from cellworks.llm import batches


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (["ab", "", "bb", "bc"], ["a", "bbbb", "c"]),
        (["a", "a", "b", "c"], ["aa", "b", "c"]),
        ([], []),
    ],
)
def test_emits_complete_groups_at_group_boundaries(given, expected):
    sorted_batches = (
        pa.record_batch({"key": pa.array(keys, pa.string())}) for keys in given
    )
    aligned_batches = batches.align_batches_to_groups(sorted_batches, "key")
    assert ["".join(batch["key"].to_pylist()) for batch in aligned_batches] == expected


@pytest.mark.parametrize("by_length", [False, True])
def test_slices_are_size_bounded_and_preserve_all_rows(monkeypatch, by_length):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["x" * size for size in (3, 0, 25, 4, 4, 4, 9, 1)]
    slices = batches.slice_batches(
        [pa.record_batch({"text": texts})], by_length=by_length
    )
    actual = [batch["text"].to_pylist() for batch in slices]
    assert sum(actual, []) == (sorted(texts) if by_length else texts)
    assert all(len("".join(slice_texts[1:])) < 10 for slice_texts in actual)
