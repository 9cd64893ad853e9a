"""Small documents tables that the tests build."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    def build(rows):
        """Rows are ``(doc_id, text)``, ``(doc_id, text, lang)`` or ``(doc_id, text, lang, source)``."""
        full = [(*r, *[None] * (4 - len(r)), len(r[1]) if r[1] is not None else None) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)
    return build
