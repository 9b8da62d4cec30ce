import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: missing and empty values, repeats, long texts, a clashing column."""
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    prose = "the cat and the dog of the house went to the river in the morning " * 3
    texts = [None, "", "  \n", "one", "one", passage, "new start " + passage, passage + " end",
             prose, "é" * 120 + " " + passage, "x" * 3000, "a b " * 2000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7)
            for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, passage, "fr", "s1", 7)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size int")
