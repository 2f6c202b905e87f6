from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tallygrove.llm.tokenizing import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary_path: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets token ids by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(vocabulary_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
