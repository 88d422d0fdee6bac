"""The main text of web pages.

Markup comes first.  Where a page marks its article, the article's own blocks
are read, without what is named as menu, advert, comment and the like.  An
article within a form or a wrapper named like a side part counts if no other has
text.  Within an article, parts whose names only hint at a side part, and a list
of links at its end, are judged by how much of the text they hold.

What markup does not tell, the other pages of the host do.  The tokens of all its
pages form suffix arrays, cut off at a fixed depth: suffixes that agree to that
depth stand side by side, and their tokens are boilerplate if they come from
enough distinct pages.  Two are enough where no article is marked.  Articles
quote each other, so there it takes most articles of the host, and a text that
consists mostly of such runs is a copy and stays whole.  Pages whose texts
differ in no word are one page under several addresses.

No suffix array of all articles is ever in one place.  A run that most articles
hold is held by most articles of at least one slice of them.  So each slice is
sorted by itself and names its frequent runs, and only these are counted in all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shared import small_side, texts_of, written
from roadpulse.llm.words import Words, mix, row_slices

#: Tokens to which suffixes of two pages must agree to count as boilerplate.
DEPTH = 8
#: Articles of a host, at least, that tell what its articles have in common.
FEWEST_ARTICLES = 3
#: Bytes of article text whose suffixes are sorted at once.
SLICE_BYTES = 8 << 20

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements that never hold main text.
OUTSIDE = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script select style svg
template textarea""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Whole names in class, id and role that mark a part as no main text.
NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo related reply
replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Names of parts whose articles are other people's or other pages' texts.
FOREIGN = frozenset("comment comments disqus related reply replies respond".split())
#: First words of names that tell how a part is laid out, such as has-sidebar.
LAYOUT = frozenset("has hide is no show with without".split())
#: Blocks of nothing but links that end an article as a list of other pages.
LINK_LIST = 3
WHITE_SPACE = re.compile(r"[ \t\n\r\f\v]+")
MARKED = ("article", "main")
#: Numbers and marks, in which two copies of a page may differ.
OTHER_THAN_WORDS = r"(?<![\p{L}\p{N}])\p{N}++(?!\p{L})|[^\p{L}\p{N}]++"

PARSED = "page_key long, page_id long, url string, marked boolean, text string"


class Block(NamedTuple):
    text: str
    hint: str  # "", "side" or "foreign"
    linked: bool


def own_text(blocks: list[Block]) -> list[str]:
    """The blocks of an article without other people's texts, smaller side
    parts and a closing list of links; one that holds nothing else keeps them."""
    blocks = [b for b in blocks if b.hint != "foreign"] or blocks
    plain = [b for b in blocks if not b.hint]
    if 2 * sum(len(b.text) for b in plain) >= sum(len(b.text) for b in blocks):
        blocks = plain
    end = len(blocks)
    while end and blocks[end - 1].linked:
        end -= 1
    return [b.text for b in (blocks[:end] if end and len(blocks) - end >= LINK_LIST else blocks)]


class Blocks(HTMLParser):
    """Collects a page's blocks: those within a marked article apart."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.article: list[Block] = []
        self.wrapped: list[Block] = []
        self.rest: list[Block] = []
        self.parts: list[str] = []
        self.inside = 0
        self.hint, self.hinted, self.hint_depth = "", "", 0  # its kind, element and nesting
        self.in_link, self.unlinked = False, 0
        self.skipped, self.depth = "", 0
        self.may_hold = False  # an article within the skipped element counts
        self.around: list[tuple[str, int, int]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        block = WHITE_SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts.clear()
        if block:
            (self.wrapped if self.around else self.article if self.inside else self.rest).append(Block(block, self.hint, not self.unlinked))
        self.unlinked = 0

    def text(self) -> str:
        return "\n".join(own_text(self.article or self.wrapped) or [b.text for b in self.rest])

    def note_hint(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        """Follows an element within an article that is named in part like a
        side part, as comment-list is."""
        if self.hinted:
            self.hint_depth += tag == self.hinted
        elif self.inside and tag in BLOCKS and tag not in MARKED:
            names = [re.split("[-_]+", name) for key, value in attributes if key in ("class", "id") for name in (value or "").lower().split()]
            words = {w for name in names if name[0] not in LAYOUT for w in name}
            if not NAMES.isdisjoint(words):
                self.hint = "side" if FOREIGN.isdisjoint(words) else "foreign"
                self.hinted, self.hint_depth = tag, 1

    def outside(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        named = {w for name, value in attributes if name in ("class", "id", "role") for w in (value or "").lower().split()}
        if tag in OUTSIDE or (tag == "header" and not self.inside):
            self.may_hold = tag == "form" and FOREIGN.isdisjoint(named)
            return True
        self.may_hold = FOREIGN.isdisjoint(named)
        return tag not in ("html", "body", *MARKED) and not NAMES.isdisjoint(named)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.skipped == "p" and tag in BLOCKS:  # a paragraph ends where the next block starts
            self.skipped = ""
        if self.skipped and tag in MARKED and self.may_hold:
            self.end_block()
            self.around.append((self.skipped, self.depth, self.inside))
            self.skipped, self.inside = "", 0
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.in_link = tag == "a" or (self.in_link and tag not in BLOCKS)
        if self.outside(tag, attributes):
            self.skipped, self.depth = tag, 1
        elif tag in MARKED:
            self.inside += 1
        else:
            self.note_hint(tag, attributes)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # only elements without end tag may close themselves

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if self.depth and tag not in (*MARKED, "body"):
                return
            closed, self.skipped = self.skipped, ""
            if closed == tag:
                return
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.in_link = False
        self.hint_depth -= tag == self.hinted
        if self.hinted and (not self.hint_depth or tag in MARKED):
            self.hint = self.hinted = ""
        if tag in MARKED:
            self.inside = max(0, self.inside - 1)
            if self.around and not self.inside:  # back in the element around the article
                self.skipped, self.depth, self.inside = self.around.pop()
                self.may_hold = True

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.unlinked += not self.in_link and not data.isspace()


def parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Blocks(html) for html in texts_of(batch, "html")]
            yield pa.record_batch([batch.column("page_key"), batch.column("page_id"), batch.column("url"),
                                   pa.array([bool(b.article or b.wrapped) for b in found], pa.bool_()),
                                   pa.array([b.text() for b in found], pa.string())],
                                  ["page_key", "page_id", "url", "marked", "text"])

    return pages.mapInArrow(parse, PARSED)


def suffixes(pages: DataFrame) -> DataFrame:
    """Every suffix of the pages' tokens by the hash of its first tokens."""
    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in row_slices(batch.column("text")):
                words = Words(texts)
                first, hashes = words.windows(DEPTH)
                row = words.doc[first]
                yield pa.record_batch([*(batch.column(c).take(pa.array(row + at)) for c in ("host", "page_key", "text_key")),
                                       pa.array((first - words.first[row]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                                      ["host", "page_key", "text_key", "at", "prefix"])

    return pages.mapInArrow(sort_keys, "host long, page_key long, text_key long, at int, prefix long")


def host_runs(texts: pa.Array, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of the first tokens of every suffix; the hash tells
    the same run on two hosts apart."""
    words = Words(texts)
    first, hashes = words.windows(DEPTH)
    row = words.doc[first]
    return row, first - words.first[row], mix(hashes ^ mix(hosts.view(np.uint64))[row]).view(np.int64)


def frequent_runs(articles: DataFrame) -> DataFrame:
    """Runs that three quarters of a host's articles in one slice hold.

    `n` is by how much a run exceeds the most that goes unnamed in its slice;
    a row without run gives that most.
    """
    def sort_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host_of = batch.column("host").to_numpy()
            for at, texts in row_slices(batch.column("text"), SLICE_BYTES):
                hosts, number, articles = np.unique(host_of[at:at + len(texts)], return_inverse=True, return_counts=True)
                unnamed = (3 * articles + 3) // 4 - 1
                row, _, runs = host_runs(texts, host_of[at:at + len(texts)])
                order = np.argsort(runs, kind="stable")  # the rows of a run stay in order
                row, runs = row[order], runs[order]
                new_run = np.append(True, runs[1:] != runs[:-1])[:len(runs)]
                start = np.flatnonzero(new_run)
                new_row = new_run | np.append(True, row[1:] != row[:-1])[:len(runs)]
                host = number[row[start]]
                more = (np.add.reduceat(new_row, start, dtype=np.int64) if len(start) else start) - unnamed[host]
                named = more > 0
                yield pa.record_batch([pa.array(np.append(hosts, hosts[host[named]])),
                                       pa.concat_arrays([pa.nulls(len(hosts), pa.int64()), pa.array(runs[start[named]])]),
                                       pa.array(np.append(unnamed, more[named]))], ["host", "run", "n"])

    return articles.mapInArrow(sort_slices, "host long, run long, n long")


def held(text: str, host: int, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of the `runs` a text holds, and where they start."""
    _, at, own = host_runs(pa.array([text], pa.large_string()), np.array([host], np.int64))
    hit = np.isin(own, runs.to_numpy())
    return own[hit], at[hit]


def common_runs(articles: DataFrame) -> DataFrame:
    """`host`, and the `runs` that three quarters of its articles hold.  Copies
    of an article count once."""
    copied = written(articles.groupBy("text_key").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").select("text_key", "first"), "page-copies")
    single = articles.join(small_side(copied), "text_key", "left").filter("first is null or first = row").select("host", "text")
    hosts = written(single.groupBy("host").agg(F.count("*").alias("articles")).filter(F.col("articles") >= FEWEST_ARTICLES), "page-hosts")
    single = single.join(small_side(hosts), "host", "left_semi")
    named = written(frequent_runs(single), "page-frequent-runs")
    unnamed = named.filter("run is null").groupBy("host").agg(F.sum("n").alias("unnamed"))
    likely = written(named.filter("run is not null").groupBy("host", "run").agg(F.sum("n").alias("n"))
                     .join(unnamed, "host").join(hosts, "host")
                     .filter("4 * (n + unnamed) >= 3 * articles").groupBy("host").agg(F.collect_list("run").alias("runs")), "page-likely-runs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            own = [np.unique(held(text, host, runs.values)[0]) for host, text, runs in zip(hosts, texts_of(batch, "text"), batch.column("runs"))]
            yield pa.record_batch([pa.array(np.repeat(np.array(hosts, np.int64), list(map(len, own)))),
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *own]))], ["host", "run"])

    return (single.join(small_side(likely), "host").mapInArrow(count, "host long, run long").groupBy("host", "run").count()
            .join(hosts, "host").filter("4 * count >= 3 * articles").groupBy("host").agg(F.collect_list("run").alias("runs")))


def unique_runs(text: str, starts: list[int]) -> str:
    """The text without the tokens that repeated suffixes cover."""
    covered = {k for at in starts for k in range(at, at + DEPTH)}
    blocks, n = [], 0
    for block in text.split("\n"):
        words = block.split(" ")
        kept = " ".join(w for k, w in enumerate(words, n) if k not in covered)
        n += len(words)
        if kept:
            blocks.append(kept)
    return "\n".join(blocks)


def without_common_runs(text: str, host: int, runs: pa.Array) -> str:
    """An article without what most articles of its host hold, unless that is
    at least half of it."""
    starts = held(text, host, runs)[1].tolist()
    covered = {k for at in starts for k in range(at, at + DEPTH)}
    return unique_runs(text, starts) if 2 * len(covered) < text.count(" ") + text.count("\n") + 1 else text


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page.

    Character references are decoded, white space within a block is one space,
    blocks are joined by line feeds.  Null and empty pages have an empty text.
    Rows whose texts have the same words (numbers and marks aside) count as one
    page when repeats are sought, so they do not remove each other.  Very long
    pages are read whole.  Other columns are not read; an empty table
    gives an empty result.
    """
    pages = pages.select(F.xxhash64("url", "html").alias("page_key"), F.col("page_id").cast("long").alias("page_id"),
                         F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    host = F.xxhash64(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    texts = written(parsed(pages).withColumn("row", F.monotonically_increasing_id()).withColumn("host", host)
                    .withColumn("text_key", F.xxhash64("host", F.regexp_replace(F.lower("text"), OTHER_THAN_WORDS, " "))), "page-texts")
    places = written(suffixes(texts.filter("not marked and text <> ''").select("host", "page_key", "text_key", "text")), "page-suffixes")
    shared = (places.groupBy("host", "prefix").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .filter("low < high").select("host", "prefix"))
    covered = written(places.join(shared, ["host", "prefix"]).groupBy("page_key").agg(F.collect_set("at").alias("starts")), "page-repeats")
    common = written(common_runs(texts.filter("marked and text <> ''")).withColumn("marked", F.lit(True)), "page-common-runs")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [unique_runs(text, starts) if starts else without_common_runs(text, host, runs.values) if runs.is_valid else text
                    for text, starts, host, runs in zip(
                        texts_of(batch, "text"), batch.column("starts").to_pylist(), batch.column("host").to_pylist(), batch.column("runs"))]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(kept, pa.string()),
                                   pa.array(list(map(len, kept)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (texts.join(small_side(covered), "page_key", "left").join(small_side(common), ["host", "marked"], "left")
            .select("page_id", "url", "host", "text", "starts", "runs")
            .mapInArrow(clean, "page_id long, url string, text string, n_chars long"))
