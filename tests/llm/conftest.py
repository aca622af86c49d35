import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes documents from (doc_id, text) or (doc_id, text, lang, source)."""

    def make(rows):
        full = [(r + (None, None))[:4] for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], SCHEMA)

    return make


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, near copies, shared passages, empty and odd ones."""
    draw = random.Random(3)
    words = [draw.choice("bcdfgl") + draw.choice("aeiouéö") + draw.choice("mnrst") * draw.randint(1, 2) for _ in range(60)]
    prose = lambda n: " ".join(draw.choice([*words, "the", "of", "der", "la"]) for _ in range(n))
    passage = prose(45)
    rows = [prose(draw.randint(1, 120)) for _ in range(60)]
    rows += [rows[3]] * 5 + [rows[4] + " end", "x " + rows[4], rows[5].upper()]
    rows += [f"{prose(draw.randint(0, 30))} {passage} {prose(9)}" for _ in range(8)] + [passage + "\n" + passage]
    rows += [None, "", " \t\n", "a", "é", "ab " * 150, "z" * 700, "one,two\x0bthree\xa0four", "%%% $$$"]
    return list(enumerate(rows, 10))
