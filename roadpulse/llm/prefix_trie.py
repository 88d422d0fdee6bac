"""The prefix trie of all conversations: which begin alike, and what sharing
their beginnings saves.

The trie is built by halving depths, as a van Emde Boas layout divides a tree.
Conversations are cut at half depth; the cut prefixes get names, each distinct
one a name of its own; then the trie above the cut and the forest below it,
whose trees hang on those names, are built in the same way.  Parts of one size
don't depend on each other, so each size is one pass over all of them, and a
conversation of n turns takes about log2(n) passes in place of n.  In the end
the totals of the lower trees are grafted onto the upper ones, from the
smallest parts to the largest.

A cut at depth d divides a part of 2^(k+1) levels if 2^k is the largest power
of two in d; `_cut(k)` is that test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.native import words_of
from roadpulse.llm.shared import written
from roadpulse.llm.turns import numbered, sequence_digests

ROOT = "root"
#: Members of a node are listed in text by ranges of this many ids first.
ID_RANGE = 4096


def _cut(k: int) -> Column:
    return F.col("depth") % (2 << k) == 1 << k


def _part(k: int) -> Column:
    """The part of 2^(k+1) levels that a depth lies in."""
    return F.floor(F.col("depth") / (2 << k))


def named_prefixes(steps: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """A name for every prefix of every conversation, equal only for equal
    prefixes: conv_id, depth, name.  `steps` holds a digest of each turn."""
    # Digests of runs of 1, 2, 4, ... turns, by the depth at which they end.
    runs = [steps.select("conv_id", "depth", "digest")]
    for k in range(1, levels):
        pairs = runs[-1].groupBy("conv_id", (F.ceil(F.col("depth") / (1 << k)) * (1 << k)).alias("end")).agg(
            F.count("depth").alias("n"), F.md5(F.concat(F.min_by("digest", "depth"), F.max_by("digest", "depth"))).alias("digest"))
        runs.append(written(pairs.where("n = 2").select("conv_id", F.col("end").alias("depth"), "digest"), "turn-runs"))
    # The largest parts are cut first; each cut prefix is named by the prefix
    # where its part begins and the run of turns from there to the cut.
    names = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"))]
    for k in reversed(range(levels)):
        above = reduce(DataFrame.union, names).withColumnRenamed("depth", "begin")
        cuts = runs[k].where(_cut(k)).withColumn("begin", F.col("depth") - (1 << k)).join(above, ["conv_id", "begin"])
        names.append(written(cuts.select("conv_id", "depth", F.md5(F.concat("name", "digest")).alias("name")), "prefix-names"))
    return reduce(DataFrame.union, names)


def grafted(nodes: DataFrame, prefixes: DataFrame, totals: list[str], levels: int) -> DataFrame:
    """`nodes` with `totals` summed over everything below each node."""
    for k in range(levels):
        lower = nodes.where(_cut(k)).select("conv_id", _part(k).alias("part"), *totals)
        upper = prefixes.where(F.col("depth") % (2 << k) < 1 << k).select("conv_id", _part(k).alias("part"), "name")
        sums = lower.join(upper, ["conv_id", "part"]).groupBy("name").agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
        nodes = written(nodes.join(sums, "name", "left").select(
            *[c for c in nodes.columns if c not in totals], *[(F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals]), "trie-totals")
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one
    included: conv_id (the smallest that begins so) and depth, which name the
    node; parent_conv_id (with depth - 1 the parent; null for the root);
    n_convs; n_children; n_leaves (nodes without children at or below it);
    saved_tokens (words that need not be stored again if each node's turn is
    kept once, at or below it); ends_sha256 (of the ids of conversations that end
    here, ascending, joined by commas).

    `turns` holds conv_id, turn, role and text, ordered as `numbered` says;
    other columns are ignored and null roles and texts count as empty.
    `conversations` (conv_id) lists all of them, also those without turns,
    which end at the root; repeated ids count once and null ones not at all.
    Without any conversation there is no node.
    """
    ids = written(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct(), "conversation-ids")
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    steps = written(numbered(known).select("conv_id", "depth", F.size(words_of(F.col("text"))).cast("long").alias("words"),
                                           F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("digest")), "turn-digests")
    levels = int(steps.agg(F.max("depth")).first()[0] or 0).bit_length()
    prefixes = written(named_prefixes(steps, ids, levels).join(steps.select("conv_id", "depth", "words"), ["conv_id", "depth"], "left"), "prefixes")

    nodes = prefixes.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.first("words").alias("words"))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = written(nodes.join(above, ["conv_id", "depth"], "left"), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("parent").alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, "name", "left").join(parents, "parent", "left").select(
        "name", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_tokens")))
    nodes = grafted(written(nodes, "trie-totals"), prefixes, ["n_leaves", "saved_tokens"], levels)

    last = prefixes.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    listed = (last.groupBy("name", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")))
    ends = sequence_digests(listed, "name", ["range"], ",")
    return nodes.join(ends, "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
