import pytest
from tokenizers import Tokenizer

from rentlens.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def definition() -> str:
    return read_tokenizer()


@pytest.fixture(scope="session")
def library(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)
