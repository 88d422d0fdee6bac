"""Quality verdicts and fingerprints against plain Python and held-out texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from samples import ODD_TEXTS, prose, table, with_clashing_names, words_of

from roadpulse.llm import jobs
from roadpulse.llm.fingerprints import fingerprinted, shared_places, with_anchors
from roadpulse.llm.quality import judged, keep_good


def counts(text: str | None) -> tuple:
    words = words_of(text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_plain_counts(spark):
    texts = [*ODD_TEXTS, "a b c d e f g h i " * 2 + prose(1, 30), "a b c d e f g h x a b c d e f g h " + prose(2, 60), "a " * 9, "a " * 40,
             "x\nx\n\n\n x\nx\r\ny", "# 1 | 2 $$$ <b> 100% &amp; **", prose(3, 20), prose(3, 19), "\n".join([prose(4, 5)] * 4)]
    rows = list(enumerate(texts))
    trusted = spark.createDataFrame([(1,), (None,), (99,)], "doc_id long")
    got = judged(with_clashing_names(table(spark, rows)), trusted)
    found = got.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {k: counts(text) for k, text in rows}
    assert not any(r.base_failed and r.kept for r in found)


def test_held_out_documents_are_told_apart(spark):
    """Half of the good documents are named as such; the others and the
    unlike ones must be told apart."""
    good = [(k, prose(k, 600, 300)) for k in range(120)]
    junk = [(1000 + k, prose(k, 600, 300, prefix="spam")) for k in range(60)]
    documents = table(spark, good + junk)
    trusted = spark.createDataFrame([(k,) for k in range(0, 120, 2)], "doc_id long")
    left = keep_good(documents, trusted)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {k for k, _ in good}


def test_toxic_documents_are_not_trusted(spark, tmp_path):
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 0, 1), (5, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.doc_id for r in jobs.trusted_of(spark, str(tmp_path)).collect()) == [1, 5]


def test_toxic_documents_that_nobody_marked_go(spark):
    """Invented insults make up a fiftieth of the toxic texts, half of which are
    marked."""
    def text(k: int, toxic: bool) -> str:
        words = prose(k, 300, 900).split()
        if toxic:
            for at in range(k % 40, 300, 50):
                words[at] = ("grobnik", "slurfen", "dratwit")[(at + k) % 3]
        return " ".join(words)

    documents = table(spark, [(k, text(k, k % 10 == 0)) for k in range(1200)])
    trusted = spark.createDataFrame([(k,) for k in range(1, 1200, 10)], "doc_id long")
    toxic = spark.createDataFrame([(k,) for k in range(0, 1200, 20)] + [(None,)], "doc_id long")
    left = {r.doc_id for r in keep_good(documents, trusted, toxic).collect()}
    assert left == {k for k in range(1200) if k % 10}
    assert len(keep_good(documents, trusted, toxic.limit(0)).collect()) == 1200


def test_without_trusted_documents_plain_counts_decide(spark):
    documents = table(spark, [(1, prose(1, 50)), (1, prose(1, 50)), (2, "short"), (3, None)])
    assert [r.doc_id for r in keep_good(documents, documents.limit(0)).collect()] == [1, 1]


def test_fingerprints_follow_the_text(spark):
    text = prose(1, 900)
    texts = [*ODD_TEXTS, text, text, text[:-40] + " changed at the end", prose(2, 900), "odd length x", "\U0001F600\U0001F601\U0001F602"]
    rows = [(5 * k - 20, t) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprinted(with_clashing_names(table(spark, rows)).repartition(4)).collect()}
    assert len(got) == len(rows)
    by_text: dict[str, set] = {}
    for k, (doc_id, t) in enumerate(rows):
        own, following = t or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text.setdefault(own, set()).add(row.fingerprint)
        by_text.setdefault(edited, set()).add(row.edited_fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    first = len(ODD_TEXTS)
    near = [got[rows[first + k][0]].near_next for k in range(3)]
    assert near[0] == 1 and near[1] > 0.85 and near[2] < 0.1
    # Half of the words stay and half are new: a third of all anchors is common.
    assert got[rows[first + 2][0]].near_edited == pytest.approx(1 / 3, abs=0.2)


def test_a_short_passage_of_two_long_texts_is_found_with_its_places(spark):
    passage = prose(7, 12, prefix="p")
    a, b = (" ".join([prose(k, n, 10**6), passage, prose(k + 1, 9000, 10**6)]) for k, n in ((20, 4000), (30, 7500)))
    row = spark.createDataFrame([(a, b, "")], "a string, b string, c string")
    for name in "abc":
        row = with_anchors(row, name, f"in_{name}")
    got = row.select("in_a", "in_b", "in_c", shared_places("in_a", "in_b").alias("places"), shared_places("in_a", "in_c").alias("none")).first()
    runs = [{}, {}]
    for places, text in zip(runs, (a, b)):
        words = text.split()
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), k)
    anchors = [{x.word for x in xs} for xs in (got.in_a, got.in_b)]
    want = sorted((k, runs[1][run]) for run, k in runs[0].items() if run in runs[1] and k in anchors[0])
    assert [tuple(p) for p in got.places] == want and len(want) >= 3 and got.none == [] and got.in_c == []
    assert {(x - 4000, y - 7500) for x, y in want} <= {(k, k) for k in range(10)}
    # About two runs in three are anchors, also in a long text.
    assert all(0.6 < len(xs) / len(text.split()) < 0.73 for xs, text in zip(anchors, (a, b)))


def test_no_documents_give_no_rows(spark):
    nothing = table(spark, [(1, "x")]).limit(0)
    assert fingerprinted(nothing).collect() == [] and judged(nothing, nothing).collect() == []
