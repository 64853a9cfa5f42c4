"""Made-up texts for the tests of the corpus operators."""

import random


def sentence(rng: random.Random, n: int, words: int = 4000) -> list[str]:
    """``n`` invented words."""
    return ["w" + "".join(chr(97 + int(c)) for c in str(rng.randrange(words))) for _ in range(n)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)
