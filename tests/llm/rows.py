"""Small documents made up for the tests, with every odd case the operators name."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def odd_documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): prose with copies, near copies, shared passages, empties and nulls."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ur", "ta", "so", "ve", "ß", "日"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(90)
    texts = [prose(rng.randint(12, 160)) for _ in range(50)]
    texts += [texts[0], texts[0], texts[1], texts[2].upper()]
    for i in range(6):  # near copies, each a little farther from the first
        near = texts[3].split()
        for k in range(i + 1):
            near[k * 3 % len(near)] = word()
        texts.append(" ".join(near))
    texts += [f"{prose(20)} {shared} {prose(30)}" for _ in range(4)]
    texts += [None, None, "", " \t\n", "one", "Two words", "a b c", "a b c", "x" * 700, "line\n" * 80, prose(3000), "\x1c mixed\x0bspace", "\U0001f600 " * 60]
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None, "s1"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows, schema: str = SCHEMA):
    """The rows with extra columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, schema).repartition(3).withColumns({c: F.lit("own") for c in ("size", "taken", "token", "ids", "document", "stratum", "mark", "weight", "kept")})
