"""Small tables of made-up documents, odd rows included."""

import random

WORDS = "the of and river stone light under quiet market seven walk paper green cloud house train".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n", "s", "ing"]) for _ in range(words))


def documents(spark, rows):
    """A documents table with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")


ODD = [(1, None), (2, ""), (3, " \t\n "), (None, "no id here"), (4, prose(1, 300)), (4, prose(1, 300)), (5, prose(1, 300)), (6, "é " * 5), (7, prose(2, 9_000)), (8, "<|endoftext|> a b 世界")]
