"""Repeated passages and repeated lines against plain comparisons."""

from __future__ import annotations

from samples import ODD_TEXTS, prose, table, with_clashing_names, words_of

from roadpulse.llm.line_chunks import drop_repeated_lines, without_repeated_lines
from roadpulse.llm.substring_dedup import remove_repeats

SIZE = 20


def without_earlier_windows(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        gone = set()
        for k in range(len(words) - SIZE + 1):
            window = tuple(words[k:k + SIZE])
            if window in seen:
                gone.update(range(k, k + SIZE))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_only_later_occurrences_of_long_passages_go(spark):
    passage = prose(1, 55)
    rows = [(k, f"{prose(10 + k, 30)} {passage} {prose(50 + k, 10)}") for k in range(20)]
    rows += [(30, passage + " " + passage), (31, prose(2, 19)), (32, prose(2, 19)), (33, prose(3, 20)), (34, prose(3, 20)),
             (35, prose(3, 20).replace(" ", "\n\t")), (36, prose(3, 20).upper())]
    rows += [(100 - k, text or "") for k, text in enumerate(ODD_TEXTS)]
    got = remove_repeats(with_clashing_names(table(spark, rows)).repartition(6)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == without_earlier_windows(rows)


def test_repeated_rows_and_rows_without_id_keep_their_text(spark):
    text = prose(4, 60)
    got = remove_repeats(table(spark, [(1, text), (1, text), (None, text), (2, text), (3, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60), (3, 0)]


def lines(seed: int, n: int) -> list[str]:
    return [prose(1000 * seed + k, 6) for k in range(n)]


def test_shared_runs_of_lines_stay_in_the_first_document(spark):
    notice = lines(1, 40)
    rows = [(k, "\n".join([*lines(10 + k, 7 + k), *notice, *lines(50 + k, 5)])) for k in range(12)]
    rows += [(100 + k, text) for k, text in enumerate(ODD_TEXTS)]
    documents = with_clashing_names(table(spark, rows)).repartition(5)
    got = {r.doc_id: r for r in without_repeated_lines(documents).select("row.doc_id", "text", "n_lines", "n_removed").collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        row, text = got[doc_id], text or ""
        assert row.n_lines == (len(text.split("\n")) if text else 0)
        if doc_id in range(1, 12):
            left = row.text.split("\n")
            own = [line for line in text.split("\n") if line not in notice]
            assert [line for line in left if line not in notice] == own
            assert row.n_removed == row.n_lines - len(left) >= 25
        else:
            assert (row.text, row.n_removed) == (text, 0)


def test_a_run_repeated_in_one_document_stays_once_and_single_lines_stay(spark):
    notice = lines(2, 40)
    twice, single = "\n".join([*notice, "between", *notice]), "\n".join(["a line that many hold", *lines(3, 2)])
    documents = table(spark, [(1, twice), (2, single), (3, single.replace(lines(3, 2)[0], "other")), (None, twice)])
    left = drop_repeated_lines(documents)
    assert left.columns == documents.columns
    got = {r.doc_id: r for r in left.collect()}
    assert got[1].text.split("\n")[:41] == [*notice, "between"] and len(got[1].text.split("\n")) < 60
    assert got[1].n_chars == len(got[1].text)
    assert got[3].text.startswith("a line that many hold")
    assert got[None].text == twice


def test_short_passages_go_whole_wherever_they_stand(spark):
    """Passages of two to six lines, some with blank lines, some held only in
    part, between lines that no other document has."""
    rows, wanted = [], {}
    for size in range(2, 7):
        for k in range(8):
            passage = lines(100 + 10 * size + k, size)
            if k % 2:
                passage.insert(-1, "")
            before, after = lines(1000 + 100 * size + k, k), lines(3000 + 100 * size + k, 3)
            doc_id = 100 * size + 3 * k
            rows += [(doc_id, "\n".join([*lines(5000 + doc_id, 2), *passage, "the end"])),
                     (doc_id + 1, "\n".join([*before, *passage, *after])),
                     (doc_id + 2, "\n".join([*after[::-1], *passage[-3:], *before[::-1]]))]
            wanted |= {doc_id: rows[-3][1], doc_id + 1: "\n".join([*before, *after]), doc_id + 2: "\n".join([*after[::-1], *before[::-1]])}
    left = drop_repeated_lines(table(spark, rows).repartition(5)).collect()
    assert {r.doc_id: r.text for r in left} == wanted


def test_the_first_place_of_a_pair_stays_whole(spark):
    documents = table(spark, [(1, "la la\nla la\nla la\nla la"), (2, "own\nla la\nla la\nla la"), (2, "la la\nla la\nown")])
    left = drop_repeated_lines(documents).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, "la la\nla la"), (2, "own"), (2, "own")]
