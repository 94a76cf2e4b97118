"""Small made-up documents with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, id long, n int, token string, spans string, component string"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Invented words in lines; later texts copy, edit or quote earlier ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéñ") for _ in range(r.randint(2, 7))) for _ in range(4000)]

    def prose(n: int) -> str:
        return "".join(r.choice(words) + (".\n" if r.random() < 0.08 else " ") for _ in range(n))

    passage = prose(60)
    texts = [prose(r.choice([3, 20, 60, 150, 400])) for _ in range(60)]
    for _ in range(60):
        base = r.choice(texts[:60])
        kind = r.randrange(4)
        if kind == 0:
            texts.append(base if r.random() < 0.5 else base.upper().replace("É", "é").replace("Ñ", "ñ"))
        elif kind == 1:
            own = base.split(" ")
            for _ in range(max(1, len(own) // r.choice([30, 60, 120]))):
                own[r.randrange(len(own))] = r.choice(words)
            texts.append(" ".join(own))
        elif kind == 2:
            texts.append(prose(30) + passage + prose(30))
        else:
            cut = r.randrange(len(base) + 1)
            texts.append(prose(10) + base[:cut])
    # One large group of slightly different copies, more than an R-tree leaf holds.
    own = prose(80).split(" ")
    for _ in range(45):
        copy = list(own)
        copy[r.randrange(len(copy))] = r.choice(words)
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "one two three four", "ONE two three four", "a " * 3000, "x" * 5000, "line\n" * 12, "\n\n\n\n\n"]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    order = random.Random(1)
    own = made_up_texts()
    ids = order.sample(range(10_000), len(own))
    return dict(zip(ids, own))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns, named like those that the operators use inside, that hold nulls."""
    rows = [(i, t, None if i % 3 else i, i % 5, None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
