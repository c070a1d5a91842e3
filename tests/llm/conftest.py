"""Small invented corpora: prose of made-up words, with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

from tests.conftest import data_root, odd, scratch_dir, sf001, spark


def prose(rng: random.Random, words: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ne", "ru", "sta", "tor", "ve", "é", "ß"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated and unusual texts."""
    return [None, "", " \n\t ", "one", "one two three four", "One two THREE four five", "one two three four five",
            "\n\n", "x" * 300_000, "word " * 60_000, "😀 é ß İ \x0b tab\tnew\x85line", "word " * 60_000]


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """(doc_id, text): families of near and exact copies, shared passages, and odd texts."""
    rng = random.Random(4)
    passage = prose(rng, 50)
    texts: list[str | None] = odd_texts()
    for _ in range(12):
        base = prose(rng, rng.randint(20, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(("\n" if rng.random() < 0.3 else " ").join(copy))
    for _ in range(25):
        own = prose(rng, rng.randint(5, 120))
        texts.append(" ".join(own[:5]) + "\n" + " ".join(passage) + "\n" + " ".join(own[5:]))
    ids = rng.sample(range(-5, 10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
