from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from cellworks.llm.codec import DEFAULT_VOCABULARY, BpeCodec


@pytest.fixture(scope="session")
def codec():
    return BpeCodec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to token ids with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
