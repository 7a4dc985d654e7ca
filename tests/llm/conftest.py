"""Shared data directory fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("tidy"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return a dirty version of the ``tidy_dir`` corpus. Every job must produce the same result on both."""
    return write_corpus(tmp_path_factory.mktemp("messy"), messy=True)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), empty=True)
