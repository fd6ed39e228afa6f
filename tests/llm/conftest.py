"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.prose import TextGenerator


@pytest.fixture
def prose() -> TextGenerator:
    """Return a new text generator with the same seed for every test."""
    return TextGenerator(seed=3)
