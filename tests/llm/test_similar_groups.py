"""Similarity groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F
from samples import ODD_TEXTS, prose, table, with_clashing_names

from roadpulse.llm.jaccard_join import (CANDIDATES, SHARED, candidates_of, most_common, one_of_each_group, posted,
                                        shared_in_fragment, similar_groups)

SIZE = 5


def shingles(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < SIZE:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + SIZE]) for i in range(len(words) - SIZE + 1))


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return sorted((i, len(sets[i]), top(i)) for i, _ in rows)


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for k in places:
        words[k] = f"edited{k}"
    return " ".join(words)


def made_rows():
    """Chains of texts that are like their neighbours only, texts just below
    and above the threshold, many equal ones, and odd ones."""
    rows = []
    for seed in range(12):
        text = prose(seed, 60)
        rows += [text, edited(text, 10), edited(text, 10, 30), edited(text, 10, 30, 50), edited(text, 20, 40), text.upper()]
        rows += [prose(100 + seed, 60)]
    common = prose(7, 80)
    rows += [common] * 25 + [edited(common, k) for k in range(3, 60, 2)]
    rows += [common[:200] + " " + prose(200 + k, 40) for k in range(10)]
    rows += ODD_TEXTS + ["Two words", "one"]
    return [((17 * k) % 1009, text) for k, text in enumerate(rows)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_rows()
    got = similar_groups(with_clashing_names(table(spark, rows)).repartition(5)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_one_document_of_each_group_stays(spark):
    rows = made_rows()
    documents = table(spark, [*rows, rows[0], (None, "no id"), (None, "no id")])
    left = one_of_each_group(documents)
    assert left.columns == documents.columns
    groups = {component for _, _, component in expected(rows)}
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups)
    assert ids.count(None) == 2


def test_a_fragment_answers_bundles_and_not_single_sets(spark):
    common = prose(3, 90)
    rows = [(k, f"{common} {prose(k, 30)}") for k in range(200)]
    sent = posted(table(spark, rows).coalesce(1), SIZE, 16)
    answers = sent.groupBy("part").applyInArrow(shared_in_fragment, SHARED)
    assert 0 < answers.count() <= sent.count() <= 16


def test_bitmaps_rule_out_copies_that_were_edited_in_different_places(spark):
    common = prose(9, 150)
    rows = [(k, edited(common, *range(k, 150, 50))) for k in range(0, 50, 2)] * 2
    rows += [(100 + k, edited(common, *range(k, 150, 50), 149)) for k in range(0, 50, 2)]
    sets = (posted(table(spark, rows), SIZE, 4).groupBy("part").applyInArrow(shared_in_fragment, SHARED)
            .groupBy("bundle").applyInArrow(candidates_of(80), CANDIDATES).withColumn("all", F.flatten("segments")))
    pairs = (sets.alias("x").join(sets.alias("y"), F.col("x.set_id") < F.col("y.set_id"))
             .select(F.size(F.array_intersect("x.all", "y.all")).alias("common"), F.least("x.most", "y.most").alias("most"),
                     F.least(most_common("x", "y"), most_common("y", "x")).alias("bound")).collect())
    assert len(pairs) > 1000 and all(p.common <= p.bound <= p.most for p in pairs)
    assert sum(p.bound - p.common for p in pairs) < sum(p.most - p.common for p in pairs) / 2
