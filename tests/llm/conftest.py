"""Shared fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_at_hand() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
