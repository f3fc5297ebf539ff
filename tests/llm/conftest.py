import os

import pytest

# Rows that every operator has to take: missing, empty and blank texts, repeats, odd characters, one long text.
ODD_TEXTS = [
    None, "", " \t\n\x0b\x0c\r", "a", "a", "\n\n", "one two three four", "x\x00y\x1cz\x85q　w",
    "Ünïcode ßharp ΟΔΟΣ ǅ İ 😀👍🏽 日本語テキスト", "<|endoftext|> it's <|startoftext|>x", "word " * 20_000, "y" * 50_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with columns whose names the operators use themselves."""
    rows = [(i, text, "en", i, i, "x", "y") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "a text without an id", None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, id long, n_lines long, digest string, component string")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
