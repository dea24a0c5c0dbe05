"""Small made-up rows for the corpus operators, odd ones among them."""

import random

import pytest

WORDS = ["river", "stone", "Été", "cloud", "lamp", "garden", "winter", "paper", "engine", "harbour", "сад", "violet", "market", "song"]


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mark string, row int"


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, repeated rows, nulls, blanks and a long text, with
    extra columns whose names the operators use inside."""
    base = [sentence(i, 30 + i) for i in range(12)]
    texts = [*base, base[0], base[0].upper(), base[1] + " more", base[2].replace("stone", "rock", 1), None, "", " \n\t", "one", "one",
             base[3] + "\n" + base[4], sentence(99, 4000), "a\nb\na", "漢字 " * 20]
    rows = [(i, t, None if i % 7 == 6 else "en", f"s{i % 3}" if i % 5 else None, None, "m", 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[5], (None, base[6], None, None, 1, None, None), (3, sentence(77, 40), "en", "s1", 0, "m", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
