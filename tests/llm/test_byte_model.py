"""The byte model against one that looks at all texts again for every byte.
All texts are made up."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import byte_model
from tests.llm.samples import ODD_TEXTS, prose, table, with_clashing_names, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stream(text):
    return [0] * byte_model.ORDER + list("".join(w + " " for w in words_of((text or "").translate(LOWER))).encode()) + [byte_model.END]


def log_probability(text, followers):
    total = 0.0
    data = stream(text)
    for at in range(byte_model.ORDER, len(data)):
        excluded: set = set()
        for order in range(byte_model.ORDER, -1, -1):
            counts = {b: n for b, n in followers[tuple(data[at - order:at])].items() if b not in excluded}
            if not counts:
                continue
            room = sum(counts.values()) + len(counts)
            if data[at] in counts:
                total += math.log10(counts[data[at]] / room)
                break
            total += math.log10(len(counts) / room)
            excluded |= set(counts)
        else:
            total -= math.log10(max(1, 256 - len(excluded)))
    return total


@pytest.mark.parametrize("slice_bytes", [2_000, 16 << 20])
def test_scores_equal_those_of_a_plain_model(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(byte_model, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(byte_model, "ROW_BYTES", slice_bytes // 2)
    monkeypatch.setattr(byte_model, "MOST_KEYS", slice_bytes // 4)
    texts = [prose(s, 120, 90) for s in range(12)] + [t if t is None else t[:300] for t in ODD_TEXTS] + ["New words: zymurgy ÿ!", "A a A"]
    learnt = [t for i, t in enumerate(texts) if i % 3]
    followers, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text in learnt:
        data = stream(text)
        for at in range(byte_model.ORDER, len(data)):
            for order in range(byte_model.ORDER + 1):
                followers[tuple(data[at - order:at])][data[at]] += 1
        words.update([*words_of((text or "").translate(LOWER)), None])
    n, room = sum(words.values()), sum(words.values()) + 0.1 * (len(words) + 1)
    documents = with_clashing_names(table(spark, list(enumerate(texts)))).repartition(3)
    got = {r.doc_id: r for r in byte_model.score(documents, F.col("doc_id") % 3 == 0).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*words_of((text or "").translate(LOWER)), None]
        assert tuple(got[i])[:5] == (i, i % 3 == 0, len(tokens), sum(t in words for t in tokens), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((words[t] + 0.1) / room) for t in tokens))
        assert got[i].score == pytest.approx(log_probability(text, followers))


def test_a_slice_asks_with_one_row_for_each_bucket(spark):
    texts = [prose(s, 200, 90) for s in range(4)]
    documents = table(spark, list(enumerate(texts))).select("doc_id", F.lit(False).alias("held_out"), "text").coalesce(1)
    asked = documents.mapInArrow(byte_model._slices, byte_model.SLICES).mapInArrow(byte_model._counted(3), byte_model.ASKED).toArrow()
    assert sorted(asked["bucket"].to_pylist()) == [0, 1, 2]
    total = byte_model._total(asked).to_pydict()
    data = [bytes(stream(text)) for text in texts]
    want = collections.Counter(int.from_bytes(d[at:at + byte_model.ORDER + 1]) for d in data for at in range(len(d) - byte_model.ORDER))
    assert {k: n for k, n in zip(total["key"], total["n"]) if k >= 0} == want


def test_odd_tables(spark):
    assert byte_model.score(table(spark, []), F.lit(True)).count() == 0
    rows = byte_model.score(table(spark, [(None, "a"), (1, "a"), (1, "a")]), F.lit(True)).collect()
    assert [(r.doc_id, r.n_known, r.train_tokens) for r in sorted(rows, key=lambda r: r.doc_id or 0)] == [(None, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert [r.score for r in rows] == pytest.approx([-3 * math.log10(256)] * 3)
