"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

_NAMES_IN_USE = (
    "row number node component first identity lot count window place score strength features "
    "is_good word n tally spans item_ids n_words length piece start offset turn group cut folder "
    "own passages block shard best license origin lang_pred token_ids with.dot"
).split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names collide with operator internals or outputs."""

    def add_conflicting_columns(df):
        extra_columns = [name for name in _NAMES_IN_USE if name not in df.columns]
        return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))

    return add_conflicting_columns
