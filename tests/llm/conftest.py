"""Small tables for the text operators."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Builds ``documents`` from texts, with ids from 0 and two columns the operators do not use."""
    def make(*texts, source="web"):
        rows = [(i, t, source, "en", 1, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, class string")
    return make
