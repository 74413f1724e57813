"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two, three four five six seven eight nine ten.", "a  b \n c", "é" * 300,
    "word " * 30_000, "same text here and now for all", "same text here and now for all", "\x1c odd\xa0spaces\x0b end ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, a repeated row, a null id and columns with clashing names."""
    rows = [(i, t, f"s{i % 3}" if i else None, 7, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "text without an id", "s1", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, score string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
