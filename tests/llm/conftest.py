import os

import pytest

ODD_TEXTS = [  # made up for the tests
    None, "", " \n\t", "one two three", "one  two\nthree", "x" * 30_000, "a b c d e f g h i j", "a b c d e f g h i j k", "é ß 日本語 😀", "\0 nul",
    "The plain text of one document, which another one repeats word for word.",
    "The plain text of one document, which another one repeats word for word.", "12345 --- !!!",
]
DDL = "doc_id long, text string, lang string, source string, n_chars long, copy string, Name string, level int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, repeated rows, equal, empty and very long texts, and columns named like working columns."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else f"s{i % 2}", None, "c", "n", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[10], (None, "no id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DDL)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DDL)


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def corpus(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")
