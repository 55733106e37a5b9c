"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from groundswell.llm import bpe


@pytest.fixture(scope="session")
def vocabulary():
    """The default tokenizer's vocabulary, loaded with :mod:`groundswell.llm.bpe`."""
    return bpe.load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """The default tokenizer, loaded with the ``tokenizers`` library as a reference."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )
