"""Small document tables with odd rows; all texts are made up for the tests."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark: SparkSession):
    def make(texts: list[str | None], ids: list[int | None] | None = None, parts: int = 3) -> DataFrame:
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en" if n % 2 else None, "s", None if t is None else len(t))
                for n, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, COLUMNS).repartition(parts)

    return make


def prose(words: int, seed: int) -> str:
    """Made-up words in lines of a dozen."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "en", "su", "ra", "ble", "ti", "on", "wé"]
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) for i in range(0, words, 12))


#: Empty, blank, long, repeated and non-Latin texts.
ODD = ["", " \t\n", None, "one", "two words", prose(300, 1), prose(300, 1), "日本語 テキスト\n\n 🙂 x",
       "a" * 30_000, prose(6000, 2), "\x00 nul", "<|endoftext|> it's  12½ ² x   y \n \n z ", " lead\n trail \n"]
