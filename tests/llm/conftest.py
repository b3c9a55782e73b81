"""Helpers for small tables that the tests build."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows, schema: str = DOCUMENT_SCHEMA):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, schema)
    return build
