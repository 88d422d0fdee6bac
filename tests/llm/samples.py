"""Small document tables that the tests build.  All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Column names that the jobs use themselves.
CLASHING = ("row", "words", "found", "terms", "label", "node", "part", "start", "key", "n", "lines", "gone", "chunk", "set_id")

#: Texts at the edges of what may come.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "Straße ÅNGSTRÖM 漢字 \U0001F600 é", "a b c\x0bd\r\ne",
             "x" * 30_000, "same again " * 3_000]


def prose(seed: int, n_words: int, vocabulary: int = 4000, prefix: str = "w") -> str:
    pick = random.Random(seed)
    return " ".join(f"{prefix}{pick.randrange(vocabulary)}" for _ in range(n_words))


def table(spark, rows: list[tuple[int | None, str | None]]):
    """Documents of the given ids and texts."""
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], SCHEMA)


def with_clashing_names(documents):
    return documents.selectExpr("*", *[f"'{name}' as `{name}`" for name in CLASHING])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
