import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that a user's table may have and that the operators use for their own work.
EXTRA = ["size", "copies", "kept", "id", "keys", "text_key", "label", "part", "draw", "n", "shard", "payload", "row"]


def prose(seed, n_words, vocabulary=400):
    """Made-up prose of made-up words."""
    words = random.Random(0)
    known = ["".join(words.choice(["ka", "lo", "mi", "ten", "ri", "su"]) for _ in range(words.randint(1, 4))) for _ in range(vocabulary)]
    rng = random.Random(seed)
    return " ".join(rng.choice(known) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with nulls, empty and very long texts, repeated rows and odd characters."""
    texts = [None, "", " \t\n\r ", "one", "A b c d", "É é E e É", prose(1, 60), prose(1, 60).upper(), prose(2, 30_000),
             "x y z w v " * 40, "same line\n" * 30, "<|endoftext|> isn't 42nd 中文字 🙂", prose(3, 200)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[6], rows[6], (None, prose(1, 60), None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).selectExpr("*", *(f"'other' as {c}" for c in EXTRA)).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
