"""Fixtures of the corpus tests: the definitions of two public tokenizers."""

from __future__ import annotations

import pytest

from roadpulse.llm import jobs
from roadpulse.llm.shared import tokenizer_json, tokenizer_path


@pytest.fixture(scope="session")
def word_definition() -> str:
    return tokenizer_json(tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def byte_definition() -> str:
    return tokenizer_json(tokenizer_path(jobs.BYTE_TOKENIZER))
