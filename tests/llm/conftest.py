from __future__ import annotations

import pytest

from spreadloom.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)
