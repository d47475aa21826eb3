from __future__ import annotations

import pytest

from shelfcast.llm import queries
from shelfcast.llm.support import skew


@pytest.fixture(scope="session")
def piece_model() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the skew threshold so that keys with only a few rows are salted as hot keys."""
    monkeypatch.setattr(skew, "SMALLEST_SLICE", 2)
