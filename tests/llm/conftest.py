"""Made-up rows for the corpus operators; null, empty, repeated and odd ones among them."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def build(texts):
        rows = [(i, t, "en" if i and i % 2 else None, "web", None) for i, t in texts]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build
