import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, part string, node string"


def invented_text(seed: int, words: int) -> str:
    """Words of random syllables, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ko", "ti", "re", "shu", "lan"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeated rows, a very long text, other scripts, and columns named like results."""
    texts = [None, "", " \n\t ", "...", "a", "Ünï ÇØDÉ ß İ", "日本語 テキスト", "x" * 50_000, invented_text(1, 20_000), invented_text(2, 80)]
    rows = [(i, t, ["en", "de", None][i % 3], ["s", "t", None][i % 3], None, "a", "b", "c", "d") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (20, texts[9], None, None, 5, None, None, None, None), (None, "no id", None, None, None, *"abcd")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
