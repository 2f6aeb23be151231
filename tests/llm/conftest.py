"""Documents for the tests of this folder, with every odd case that operators promise to handle."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [
        None, "", " ", "\n\n", "The  quick   brown fox.\nIt jumps, doesn't it?", "日本語 and 😀 ▁ text\x01\t\x00 end ", "<s> </s> <|endoftext|>",
        "é é É İ ß Σσς 1234 ½", "no-spaces-" * 400, "word " * 30_000, "The quick brown fox.\nIt jumps.", "The quick brown fox.\nIt jumps.",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Rows with null and repeated ids and columns that bear the names of results."""
    rows = [(i if i % 5 else None, t, i, -1) for i, t in enumerate(odd_texts)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, score long, n_tokens long").repartition(3)
