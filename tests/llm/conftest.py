"""Shared data directory fixture for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")
