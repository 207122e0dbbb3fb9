"""A byte-level BPE codec for batch conversion between text and token ids."""

from __future__ import annotations

import hashlib
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cellworks.llm.batches import flatten_bytes, sizes_to_offsets, split_bytes
from cellworks.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<i4")
CACHED_WORDS = 1 << 19
_WORDS_PER_CALL = 1024

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CODE_POINT = np.arange(256, dtype="<u2")
_BYTE_TO_CODE_POINT[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))

# An optional space followed by UTF-8 encoded Latin-1 letters. The pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = r" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*"

# The UTF-8 leading bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_SEPARATOR = (np.arange(256) < 0x80) & ~_ALPHANUMERIC


class BpeCodec:
    """BPE codec that produces the same ids as ``tokenizers``, with per-word caching.

    Texts are split only where the pre-tokenizer is guaranteed to split them too. Each distinct
    word is encoded once, and the results are stored in a bounded cache for later batches.
    Special tokens in the input are recognised but never added. Padding and truncation are disabled.
    """

    def __init__(self, path: str | None = None):
        """Load a ``tokenizer.json``. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as file:
            tokenizer_json = file.read()
        name = os.path.splitext(os.path.basename(path))[0]
        self.version = f"{name}@{hashlib.sha256(tokenizer_json).hexdigest()[:12]}"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if not _is_plain_byte_level(self._tokenizer):
            raise ValueError(
                f"{name} is not a byte-level BPE vocabulary that keeps text unchanged"
            )
        self._specials = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._spellings = self._bytes_by_id()
        self._has_plain_special = any(
            re.fullmatch(_PLAIN_WORD_PATTERN.encode(), special)
            for special in self._specials.values()
        )
        self._known = WordCache(CACHED_WORDS)

    def __setstate__(self, state: dict) -> None:
        """Restore state and disable tokenizer parallelism by default, since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vars(self).update(state)

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and text offsets. Append ``eos_id`` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = split_bytes(data, split_offsets).dictionary_encode()
        encoded = self._known.answers(words.dictionary, self._encode_words)
        packed, word_offsets = flatten_bytes(encoded.take(words.indices))
        ids = packed.view(ID_TYPE)
        offsets = (
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and their offsets. Unknown ids produce no bytes."""
        unknown_index = len(self._spellings) - 1
        indices = np.where(
            (ids >= 0) & (ids < unknown_index), ids, unknown_index
        ).astype(ID_TYPE)
        return flatten_bytes(self._spellings.take(indices))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between consecutive offsets, replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = self.spell(ids)
        texts = split_bytes(data, token_offsets[offsets]).to_numpy(zero_copy_only=False)
        return [text.decode(errors="replace") for text in texts]

    def _bytes_by_id(self) -> pa.Array:
        vocabulary = self._tokenizer.get_vocab()
        byte_decoder = {256 + index: byte for index, byte in enumerate(_UNPRINTABLE)}
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            special = self._specials.get(token_id)
            token_bytes[token_id] = special or token.translate(byte_decoder).encode(
                "latin-1"
            )
        return pa.array(token_bytes, pa.large_binary())

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where text can be split without changing its tokenization.

        Splitting is safe between an ASCII alphanumeric and a following non-alphanumeric ASCII
        character, and before the leading space of a word.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _ALPHANUMERIC[data[:-1]] & _SEPARATOR[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
        is_boundary[text_offsets[1:] - 1] = False
        for special in self._specials.values():
            for match in re.finditer(re.escape(special), data.data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed token ids."""
        matches = pc.match_substring_regex(words, rf"\A{_PLAIN_WORD_PATTERN}\z")
        is_plain = matches.to_numpy(zero_copy_only=False) & (
            not self._has_plain_special
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        encoded = [self._merge(words.take(plain_indices))]
        for start in range(0, len(other_indices), _WORDS_PER_CALL):
            batch_indices = other_indices[start : start + _WORDS_PER_CALL]
            encoded.append(self._split_and_merge(words.take(batch_indices)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_indices, other_indices]))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Run BPE directly on plain words, since pre-tokenization costs more than the merges."""
        data, offsets = flatten_bytes(words)
        byte_level_text = (
            np.insert(_BYTE_TO_CODE_POINT[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        ids, id_offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, byte_level_text.split(" ")[:-1]
        ):
            ids += [token.id for token in tokens]
            id_offsets.append(len(ids))
        return split_bytes(np.array(ids, ID_TYPE), np.array(id_offsets))

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return split_bytes(
            np.fromiter(chain(*ids), ID_TYPE), sizes_to_offsets(map(len, ids))
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
