"""Small made-up documents with everything that is odd: nulls, empty and very long texts, repeated rows, other columns."""

from __future__ import annotations

import random

import pytest

#: Names that operators use for columns of their own.
CLASHING = ["row", "n", "key", "cell", "part", "bits", "root", "at", "spans", "first", "class", "hit_row"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ta", "ri", "mon", "é", "ku", "ßel", "the", "Lo"], k=pick.randint(1, 4))) + pick.choice(["", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 300)
    rows = [(1, base), (2, base), (2, base), (3, base.replace("the", "tha", 1)), (4, None), (5, ""), (6, " \n\t "), (None, prose(2, 40)), (7, "word"), (8, "two words"), (9, prose(3, 60_000)), (10, "x" * 200_000), (11, "😀中文\x00 ▁ é" * 20)]
    return rows + [(20 + i, prose(20 + i, 5 * i)) for i in range(40)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    data = [(i, t, *[str(i)] * len(CLASHING)) for i, t in texts]
    return spark.createDataFrame(data, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
