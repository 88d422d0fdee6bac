"""Personal data against Python's regular expressions.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from samples import ODD_TEXTS, prose, table, with_clashing_names

from roadpulse.llm.privacy import found, listed, without_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdecimal()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text: str | None) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "") if accepted(kind, m.group()))


TEXTS = [*ODD_TEXTS, "Write to ann.b+c@mail.example.org, or bob@host (no domain) or x@y@z.example.", "a@b.c_d@e.f@g.h",
         "from 10.0.0.1 to 010.000.255.255.7 not 256.1.1.1 nor 1.2.3 but 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
         "12345678901234567890123 4012888888881881", "call +1 (555) 010-9999 or +44 20 7946 0000. Not +12 nor + 1 555 010 9999",
         "\U0001F600 é +49 30 1234567 ü 378282246310005", "a" * 20_000 + "@", "+1" + " " * 5_000 + "2", "1." * 5_000, "1 " * 5_000]


def test_spans_are_those_of_the_patterns(spark):
    rows = list(enumerate(TEXTS))
    got = found(with_clashing_names(table(spark, rows))).select("row.doc_id", listed(F.col("found")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in got} == {k: base_spans(text) for k, text in rows}


def test_a_name_that_tells_a_number_is_hidden_everywhere(spark):
    """One person's name stands beside one number in several texts; common
    words stand beside many numbers."""
    def lettered(seed: int, n_words: int) -> str:
        return prose(seed, n_words).translate(str.maketrans("0123456789", "abcdefghij"))

    rows = [(k, f"{lettered(k, 20)} please ask Quillonda at +49 30 5551000 {lettered(50 + k, 9)}") for k in range(6)]
    rows += [(20 + k, f"please ask {lettered(k, 5)} at +49 30 77{k:05d} today") for k in range(30)]
    rows += [(60, "Quillonda came home."), (61, "please ask at home"), (62, None)]
    documents = table(spark, rows)
    left = without_personal_data(documents)
    assert left.columns == documents.columns
    got = {r.doc_id: r.text for r in left.collect()}
    assert not any(re.search(r"Quillonda|\+49", text) for text in got.values())
    assert got[60] == "[term] came home." and got[61] == "please ask at home" and got[62] == ""
    assert "please ask [term] at [phone]" in got[0] and got[25].endswith("at [phone] today")


def test_names_beside_a_number_in_one_or_two_texts_are_hidden(spark):
    """Short names too; words that also stand elsewhere stay."""
    common = "please ask for at or today and then home call"
    rows = [(k, common) for k in range(5)]
    rows += [(10, "please ask for Wu at +49 30 5552000 today"), (11, "please call Marendil or Li at +49 30 5553000"),
             (12, "then ask Marendil and Li at +49 30 5553000"), (13, "Marendil and Li came home"), (14, "Livia, WuLi and Lisa came home"),
             (15, "please ask for Wu at +49 30 5552000 today"), (16, "came home"), (17, "call \u674e at +86 10 5554 0000")]
    got = {r.doc_id: r.text for r in without_personal_data(table(spark, rows)).collect()}
    assert got[10] == "please ask for [term] at [phone] today" and got[15] == "please ask for [term] at [phone] today"
    assert got[11] == "please call [term] or [term] at [phone]"
    assert got[13] == "[term] and [term] came home" and got[14] == "Livia, WuLi and Lisa came home"
    assert got[17] == "call [term] at [phone]"


def test_no_documents_give_no_rows(spark):
    assert found(table(spark, [(1, "x")]).limit(0)).collect() == []
