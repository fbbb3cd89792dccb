"""Helpers for small tables built by the tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with columns the operators also use inside."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "web", None if t is None else len(t), 7, "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, id long, node string")
    return build
