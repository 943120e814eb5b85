"""Documents made up for the tests: odd texts, missing values, copies and clashing column names."""

from __future__ import annotations

import pytest

WORDS = [f"w{i}" for i in range(400)]


def text(start: int, n: int) -> str:
    """``n`` words; texts with different starts share no long run of words."""
    return " ".join(f"{WORDS[(start * 37 + i * (start % 7 + 1)) % 400]}.{start}" for i in range(n))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, counts int, slot int"

PASSAGE = text(999, 60)


def odd_rows() -> list[tuple]:
    texts = [
        None, "", " \t\n", "one", "one", "ONE", "two words", "é ü x\x1cy,\x1cz   end", "a\x00b ퟿ \U0001f600",
        text(1, 30), text(1, 30), text(2, 300), text(2, 300), text(2, 300) + " changed",
        text(3, 80) + "\n" + PASSAGE + "\n" + text(4, 20), PASSAGE, text(5, 49), text(5, 49), text(6, 10) + " " + PASSAGE,
        "same " * 200, "same " * 60, text(7, 20_000), "x" * 50_000, "<|endoftext|> a<|startoftext|>b  <|endoftext|>",
        "  two  spaces \n\n and lines \n", "it's I'LL 123 4.5 ###",
    ]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "c"][i % 4], None, "s", i, None) for i, t in enumerate(texts)]
    return rows[::-1]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every row has its own id."""
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Rows that come twice, and rows without an id."""
    rows = odd_rows()[:12]
    return spark.createDataFrame(rows + rows[:6] + [(None, *r[1:]) for r in rows[:5]] + [(None,) * 8], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
