"""Tables that the operator tests build: odd rows beside plain ones, and extra columns with clashing names."""

from __future__ import annotations

import pytest


@pytest.fixture
def texts(spark):
    """Make a documents table of (id, text) rows; the extra columns bear names that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], "doc_id bigint, text string, id string, n_words int, row string")
    return make


#: Empty, blank, missing, repeated, very long, and text outside the usual letters.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n "), (None, "no id here"), (None, None), (4, "twice the same row"), (4, "twice the same row"),
            (5, "word " * 50_000), (6, "x" * 200_000), (7, "日本語 テスト 🎉 naïve İstanbul"), (8, "one")]
