import os

import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder with the public vocabulary files (TOKENIZER_DIR)."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_docs(spark):
    """Rows made up for tests: nulls, an empty and a white-space text, repeats, ties, clashing columns."""
    long = " ".join(f"word{i % 997} of{i}" for i in range(30_000))
    texts = [None, "", " \t\n", "one", "same text here", "same text here", long, "Ünï cødé 漢字 😀 <|endoftext|> end"]
    rows = [Row(doc_id=i, text=t, lang=None if i % 3 else "en", source=[None, "a", "b"][i % 3], n_chars=None,
                size=i, target="x", id=i, row=1, length="y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, n_chars long, "
                                                   "size long, target string, id long, row int, length string")
