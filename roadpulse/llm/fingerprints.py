"""Document fingerprints from closed syncmers.

Of all runs of three words, those are anchors whose smallest word (by hash)
stands at the run's beginning or end.  Whether a run is an anchor depends on
its own words alone, so texts that share a passage share its anchors, wherever
it stands.  A fingerprint is all anchors of a text with the places where they
stand: their hashes tell how alike two texts are, their places where they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.native import once, words_of
from roadpulse.llm.shared import partitions, written

#: Anchor hashes in the short form that is shown for a fingerprint.
SHOWN = 64


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds `name`: the `hash` of every anchor of `text` and the `word` it starts
    at (from 0), in order.  A text of one or two words is one anchor; one
    without words has none."""
    def anchor(h: Column, i: Column) -> Column:
        second, third = F.get("_hashes", i + 1), F.get("_hashes", i + 2)
        return F.when(third.isNotNull() & (F.least(h, third) <= second),
                      F.struct(F.xxhash64(h, second, third).alias("hash"), i.alias("word")))

    whole = F.struct(F.xxhash64(F.get("_hashes", F.lit(0)), F.get("_hashes", F.lit(1))).alias("hash"), F.lit(0).alias("word"))
    n = F.size("_hashes")
    found = F.when(n.between(1, 2), F.array(whole)).otherwise(F.array_compact(F.transform("_hashes", anchor)))
    return (rows.withColumn("_hashes", once(F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))))
            .withColumn(name, once(found)).drop("_hashes"))


def likeness(a: str, b: str) -> Column:
    """Share of common anchors among all different ones of two texts; 1 for two
    texts without words."""
    every = F.size(F.array_union(f"{a}.hash", f"{b}.hash"))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(f"{a}.hash", f"{b}.hash")) / every)


def shared_places(a: str, b: str) -> Column:
    """Where two texts agree: for each anchor of both, the first word it stands
    at in either (`word_a`, `word_b`), in the order of the first text."""
    # In the order of hashes, the first place in `a` comes right before that in `b`.
    sides = F.concat(F.transform(a, lambda x: F.struct(x["hash"].alias("hash"), F.lit(0).alias("side"), (-x["word"]).alias("word"))),
                     F.transform(b, lambda x: F.struct(x["hash"].alias("hash"), F.lit(1).alias("side"), x["word"].alias("word"))))

    def pairs(ordered: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            following = F.get(ordered, i + 1)
            return F.when((x["side"] == 0) & (following["side"] == 1) & (x["hash"] == following["hash"]),
                          F.struct((-x["word"]).alias("word_a"), following["word"].alias("word_b")))
        return F.array_sort(F.array_compact(F.transform(ordered, pair)))

    return F.transform(F.array(F.sort_array(sides)), pairs)[0]


def shown(anchors: str) -> Column:
    """A short form of a fingerprint: its smallest hashes, shortened."""
    smallest = F.slice(F.sort_array(F.array_distinct(F.transform(f"{anchors}.hash", lambda h: F.shiftrightunsigned(h, 32)))), 1, SHOWN)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def by_ranges(documents: DataFrame) -> DataFrame:
    """Deals documents by ranges of their id, in `area`.  The first of each
    range also comes as a `guest` to the range before it (the very first to
    the last), so that every document has its successor in its own area."""
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    n = partitions(documents.sparkSession)
    # No more bounds than partitions, and one first id for each range.
    bounds = sorted({int(b) for b in documents.select(key.cast("double").alias("key")).approxQuantile("key", [k / n for k in range(1, n)], 0.001)})
    area = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)
    dealt = documents.withColumn("key", key).withColumn("area", area)
    order = Window.orderBy("area")  # over one row for each range
    firsts = dealt.groupBy("area").agg(F.min("key").alias("key"))
    before = F.coalesce(F.lag("area").over(order), F.max("area").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = F.broadcast(written(firsts.select("key", before.alias("before")), "range-starts"))
    places = F.array(F.struct("area", F.lit(False).alias("guest")), F.struct(F.col("before").alias("area"), F.lit(True).alias("guest")))
    return (dealt.join(firsts, "key", "left")
            .withColumn("place", F.explode(F.filter(places, lambda p: p["area"].isNotNull())))
            .select("doc_id", "text", "key", "place.area", "place.guest").repartition(n, "area"))


def fingerprinted(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, whose last half
    is replaced by as much of the next document's beginning, and how alike the
    document is to its edited text and to the next document.  `anchors` holds
    the whole fingerprint of the document.

    Null texts are empty; very long texts keep all their anchors; equal texts
    have equal fingerprints.  Rows of one id follow each other by text, and
    rows without id come first; a single row is its own successor; an empty
    table gives an empty result; columns other than `doc_id` and `text` are not
    read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("area").orderBy("guest", "key", "text")
    half = F.expr("n_chars div 2").cast("int")
    rows = (by_ranges(documents).withColumn("next", F.lead("text").over(order)).filter(~F.col("guest"))
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next", F.lit(1), half))))
    for text, name in (("text", "anchors"), ("next", "next_anchors"), ("edited", "edited_anchors")):
        rows = with_anchors(rows, text, name)
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown("anchors").alias("fingerprint"),
                       shown("edited_anchors").alias("edited_fingerprint"), likeness("anchors", "edited_anchors").alias("near_edited"),
                       likeness("anchors", "next_anchors").alias("near_next"), "anchors")
