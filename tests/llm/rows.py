"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, bands string, mix_copies string"


def texts(seed: int = 1) -> list[str | None]:
    """Odd texts, copies, and a large family of near copies."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta", "theta", "iota", "kappa", "la", "mu", "nu", "xi"]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    out: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "a b", "日本 語 \U0001F600", "x" * 5000, say(3000)]
    base = say(60).split(" ")
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = say(1)
        out.append(" ".join(copy))
    for _ in range(60):
        text = say(rng.randrange(1, 50))
        out += [text] * rng.randrange(1, 4)
    return out


def documents(spark, seed: int = 1, parts: int = 3):
    """The texts as a documents table with further columns that other jobs use as names."""
    rng = random.Random(seed)
    rows = [(i, text, rng.choice(["xx", "yy", None]), rng.choice(["a", "a", "a", "b", "c", None]), None, 1, "b", None)
            for i, text in enumerate(texts(seed))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
