"""Exact similarity groups of documents by the Jaccard likeness of their word
n-grams, joined by vertical partitioning.

The global order of all n-grams (by hash) is cut into fragments.  Every
document's set is cut likewise, and each fragment is worked on alone: it tells
which of its n-grams several sets share, and later how many a pair has in
common; sums over the fragments give the overlap of whole sets.  Sets travel in
bundles, so a fragment answers each bundle and not each set.

* Documents with equal sets are one node from the start.
* A set must share four fifths of its n-grams with others to be like any of
  them, which leaves few nodes; what they don't share can't count any more.
* Two like sets have one of their rarest shared n-grams in common.  Each such
  n-gram first links its sets to one of them only, so a group of many near
  copies grows together without all its pairs.  Pairs that are then still in
  different groups are compared one by one, if a bitmap of each set's n-grams
  does not show that they differ in too many.

No pair above the threshold between different groups goes unseen, so the
groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shared import partitions, small_side, written
from roadpulse.llm.words import Words, mix, row_slices

SHINGLE = 5
#: Neighbouring fragments are counted together in so many groups.
SLICES = 8
#: 64-bit words of a set's bitmap.
BITMAP = 8

SETS = "doc_id long, set_id long, n_shingles long"
POSTS = "bundle long, part int, sets binary, sizes binary, counts binary, shingles binary"
SHARED = "bundle long, sets binary, sizes binary, counts binary, shingles binary, spread binary"
CANDIDATES = "set_id long, n long, most long, segments array<array<long>>, rarest array<long>, bitmap array<long>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    n_words = np.diff(words.first)
    at, shingles = words.windows(size, hashes)
    bounds = np.searchsorted(words.doc[at], np.arange(len(texts) + 1))
    out = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    for short in range(1, size):
        rows = np.flatnonzero(n_words == short)
        if len(rows):
            at, whole = words.windows(short, hashes)
            whole = mix(whole[np.searchsorted(at, words.first[rows])] + np.uint64(short))
            for row, value in zip(rows, whole):
                out[row] = np.array([value])
    return out


def set_id(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA0761D6478BD642F))) + np.uint64(len(shingles))
    return int(total.view(np.int64))


def document_sets(documents: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, texts in row_slices(batch.column("text")) for s in
                    ((len(x), set_id(x) if len(x) else None) for x in shingle_sets(texts, size))]
            yield pa.record_batch([batch.column("doc_id"), pa.array([s[1] for s in sets], pa.int64()),
                                   pa.array([s[0] for s in sets], pa.int64())], ["doc_id", "set_id", "n_shingles"])

    return documents.mapInArrow(describe, SETS)


def posted(documents: DataFrame, size: int, fragments: int) -> DataFrame:
    """Every set's shingles by fragment, many sets to a row, with the sizes of
    the whole sets.  The sets of some texts form a bundle, which is named by what
    it holds.  Within its fragment a shingle is known by 48 bits of its hash."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in row_slices(batch.column("text")):
                by_id = {set_id(s): s for s in shingle_sets(texts, size) if len(s)}
                if not by_id:
                    continue
                ids = np.fromiter(by_id, np.int64, len(by_id))
                sizes = np.fromiter(map(len, by_id.values()), np.int32, len(by_id))
                bundle = np.add.reduce(mix(ids.view(np.uint64))).view(np.int64)
                shingles = np.concatenate(list(by_id.values()))
                owner = np.repeat(np.arange(len(ids)), sizes)
                part = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                shingles, owner = shingles[order], owner[order]
                low = shingles.view(np.uint8).reshape(-1, 8)[:, :6]
                bounds = np.searchsorted(part[order], np.arange(fragments + 1))
                rows = []
                for k in np.flatnonzero(np.diff(bounds)):
                    a, b = bounds[k], bounds[k + 1]
                    own, counts = np.unique(owner[a:b], return_counts=True)
                    rows.append((k, ids[own].tobytes(), sizes[own].tobytes(), counts.astype(np.int32).tobytes(), low[a:b].tobytes()))
                part, *blobs = zip(*rows)
                yield pa.record_batch([pa.array(np.full(len(part), bundle)), pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in blobs)],
                                      ["bundle", "part", "sets", "sizes", "counts", "shingles"])

    return documents.mapInArrow(post, POSTS)


def shared_in_fragment(key: tuple, table: pa.Table) -> pa.Table:
    """The shingles of one fragment that more than one set has, by bundle and
    set, and in how many sets each is."""
    part = key[0].as_py()
    bundles = table["bundle"].to_numpy()
    order = np.argsort(bundles, kind="stable")

    def joined(name: str, dtype) -> np.ndarray:
        blobs = table[name].to_pylist()
        return np.frombuffer(b"".join([blobs[k] for k in order]), dtype)

    sets, counts = joined("sets", np.int64), joined("counts", np.int32)
    # Equal sets may be in several bundles: every fragment takes the one of the first bundle.
    _, first = np.unique(sets, return_index=True)
    once = np.zeros(len(sets), bool)
    once[first] = True
    kept = np.repeat(once, counts)
    wide = np.zeros((len(kept), 8), np.uint8)
    wide[:, :6] = joined("shingles", np.uint8).reshape(-1, 6)
    shingles = wide.view(np.uint64).ravel()[kept]
    owner = np.repeat(np.arange(len(sets)), counts)[kept]
    _, inverse, spread = np.unique(shingles, return_inverse=True, return_counts=True)
    spread = spread[inverse]
    many = spread > 1
    named = (shingles[many] | (np.uint64(part) << np.uint64(48))).view(np.int64)
    spread = spread[many].astype(np.int32)
    counts = np.bincount(owner[many], minlength=len(sets)).astype(np.int32)
    own = np.flatnonzero(counts)
    row = np.repeat(np.arange(len(order)), [len(blob) // 8 for blob in map(table["sets"].to_pylist().__getitem__, order)])[own]
    sets, sizes, counts = sets[own], joined("sizes", np.int32)[own], counts[own]
    bounds = np.searchsorted(row, np.arange(len(order) + 1))
    ends = np.append(0, np.cumsum(counts, dtype=np.int64))[bounds]
    rows = np.flatnonzero(np.diff(bounds))

    def by_row(values: np.ndarray, limits: np.ndarray) -> pa.Array:
        return pa.array([values[limits[k]:limits[k + 1]].tobytes() for k in rows], pa.binary())

    return pa.table({"bundle": bundles[order][rows], "sets": by_row(sets, bounds), "sizes": by_row(sizes, bounds),
                     "counts": by_row(counts, bounds), "shingles": by_row(named, ends), "spread": by_row(spread, ends)})


def candidates_of(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Picks the sets of a bundle that share enough shingles to be like another:
    their size, how many they share, those by fragment group, the rarest, and a
    bitmap with one bit set for each."""
    def pick(table: pa.Table) -> pa.Table:
        def joined(name: str, dtype) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype)

        sets, first, number = np.unique(joined("sets", np.int64), return_index=True, return_inverse=True)
        n = joined("sizes", np.int32)[first].astype(np.int64)
        owner = np.repeat(number, joined("counts", np.int32))
        most = np.bincount(owner, minlength=len(sets))
        room = n * (100 - percent) // 100 - (n - most)  # shingles that a set may still have and its partner not
        fits = room >= 0
        kept = fits[owner]
        owner, shingles, spread = (np.cumsum(fits) - 1)[owner[kept]], joined("shingles", np.int64)[kept], joined("spread", np.int32)[kept]
        sets, n, most, room = sets[fits], n[fits], most[fits], room[fits]

        order = np.lexsort((shingles, spread, owner))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(most) - most, most)
        rare = order[rank <= room[owner[order]]]
        group = owner * SLICES + (shingles >> 48) % SLICES
        segments = pa.ListArray.from_arrays(_ends(group, len(sets) * SLICES), pa.array(shingles[np.argsort(group, kind="stable")]))
        bits = np.zeros((len(sets), 64 * BITMAP), bool)
        bits[owner, shingles % (64 * BITMAP)] = True
        return pa.table({"set_id": sets, "n": n, "most": most,
                         "segments": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * SLICES, pa.int32()), segments),
                         "rarest": pa.ListArray.from_arrays(_ends(owner[rare], len(sets)), pa.array(shingles[rare])),
                         "bitmap": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BITMAP, pa.int32()),
                                                            pa.array(np.packbits(bits, axis=1).view(np.int64).ravel()))})

    return pick


def _ends(group: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(np.bincount(group, minlength=n))), pa.int32())


def most_common(a: str, b: str) -> Column:
    """A bound on what set `a` has in common with `b`: each bit that only `a` has
    stands for a shingle that `b` lacks."""
    lacking = [F.bit_count(F.col(f"{a}.bitmap")[k].bitwiseAND(F.bitwise_not(F.col(f"{b}.bitmap")[k]))) for k in range(BITMAP)]
    return F.col(f"{a}.most") - sum(lacking[1:], lacking[0])


def connected(links: DataFrame) -> DataFrame:
    """`node`, `label`: the smallest node that each node of `links` (a, b)
    reaches.  Labels spread over the links and then jump to their own label's
    label, so the number of rounds grows with the logarithm of a chain."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        spread = (labels.join(near, F.col("node") == F.col("a"), "left")
                  .select("node", "label", F.least("label", "near").alias("next")))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        step = written(spread.join(jump, F.col("next") == F.col("via"), "left")
                       .select("node", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved")), "labels")
        labels = step.select("node", "label")
        if step.filter("moved").isEmpty():
            return labels


def like_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets reach the threshold: overlaps are
    counted by fragment group and summed for each pair."""
    a = segments.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("segments").alias("of_a"))
    b = segments.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("segments").alias("of_b"))
    overlaps = F.zip_with("of_a", "of_b", lambda x, y: F.size(F.array_intersect(x, y)))
    common = (pairs.join(a, "a").join(b, "b")
              .select("a", "b", "n_a", "n_b", F.aggregate(overlaps, F.lit(0), lambda total, n: total + n).alias("common")))
    return common.filter(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def similar_groups(documents: DataFrame, size: int = SHINGLE, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`, the
    smallest `doc_id` reached over links of at least `percent` likeness.

    Null, empty and wordless texts have no shingles and stay alone; texts of
    fewer than `size` words count as one shingle.  Repeated rows give repeated
    results; a row without id is grouped with others but names no group.
    Other columns are not read; an empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = written(document_sets(documents, size), "shingle-sets")
    nodes = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"))

    shared = (posted(documents, size, partitions(documents.sparkSession)).groupBy("part")
              .applyInArrow(shared_in_fragment, SHARED))
    candidates = written(shared.groupBy("bundle").applyInArrow(candidates_of(percent), CANDIDATES)
                         .join(nodes.filter("node is not null").select("set_id", "node"), "set_id")
                         .select("node", "n", "most", "segments", "rarest", "bitmap"), "candidates")

    rare = candidates.select("node", "n", "most", F.explode("rarest").alias("shingle"))
    hubs = (rare.groupBy("shingle").agg(F.min(F.struct((F.col("n") - F.col("most")).alias("alone"), "node")).alias("hub"), F.count("*").alias("spread"))
            .filter("spread > 1").select("shingle", F.col("hub.node").alias("b")))
    to_hub = rare.join(hubs, "shingle").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = written(like_pairs(to_hub, candidates, percent), "hub-links")

    grouped = rare.join(connected(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = (grouped.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .filter("low < high").select("shingle"))
    open_rows = written(grouped.join(split, "shingle").join(candidates.select("node", "bitmap"), "node"), "open-shingles")
    least = F.least(most_common("x", "y"), most_common("y", "x"))
    rest = (open_rows.alias("x").join(open_rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                                      & (F.col("x.label") != F.col("y.label"))
                                      & ((100 + percent) * least >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    labels = connected(links.union(like_pairs(rest, candidates, percent)))

    groups = (nodes.join(labels, "node", "left")
              .select("set_id", F.coalesce("label", "node").alias("component_id")))
    return (sets.join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of `documents` without near copies: of each group the document
    with the smallest id stays, and of rows that share id and text one.  Rows
    without id stay."""
    groups = written(similar_groups(documents).groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")), "groups")
    copies = small_side(written(groups.filter("doc_id <> component_id").select("doc_id"), "copies"))
    twice = small_side(written(groups.filter("doc_id = component_id and n > 1").select("doc_id"), "repeated-ids"))
    left = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    return (left.join(twice, "doc_id", "left_anti")
            .unionByName(left.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(documents.columns))
