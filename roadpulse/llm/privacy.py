"""Finding and hiding personal data.

E-mail and IP addresses, payment card and telephone numbers are found by their
form.  Other words can give them away too: a name that mostly stands beside
one telephone number tells that number to whoever looks it up.  How much a word
tells is measured on the corpus.  With p(c) the share of texts that hold an
identifier c, knowing c is worth -log2 p(c) bits, and a word t gives away the
pointwise mutual information log2 p(c|t) / p(c) of them.  Words that leave less
than `BITS_LEFT` bits unknown are hidden wherever they stand.  One text is
enough to judge a word; p(c|t) is smoothed for the texts not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.native import kept_whole, once, with_new_text
from roadpulse.llm.shared import small_side, written

#: Terms are runs of three letters or more, and shorter ones that start with a
#: capital or are of a script without capitals, as names such as Li or Wu do.
TERM = r"(?<!\p{L})(?:\p{L}{3,}+|[\p{Lu}\p{Lt}\p{Lo}]\p{L}?+(?!\p{L}))"
#: Terms and characters on either side of an identifier that count as near it.
REACH = 5
REACH_CHARS = 200
#: Texts without the identifier that each term is taken to stand in besides.
UNSEEN = 0.5
BITS_LEFT = 1.0

# Each pattern starts a match only where a run of its first characters starts
# or the last match ended, and never gives characters back, so that long runs
# take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?=(?:[\x20-]?[0-9]){12})(?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def places(text: Column, pattern: Column | str, kind: str, good=None) -> Column:
    """`kind`, `start` and `end` (exclusive) of all matches that `good` accepts."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    spans = "struct<at:int,spans:array<struct<kind:string,start:int,end:int,value:string>>>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")).cast(spans)

    def located(found: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(spans), step, lambda done: done["spans"])

    found = F.transform(F.array(F.regexp_extract_all(text, pattern, F.lit(0))),
                        lambda m: F.when(F.size(m) > 0, located(m)).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")))[0]
    return F.filter(found, lambda span: good(span["value"])) if good else found


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """All identifiers of a text, by kind and place."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return F.concat(
        F.when(text.contains("@"), places(text, EMAIL, "email")).otherwise(none),
        places(text, IP, "ip", lambda v: v.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        places(text, CARD, "card", lambda v: F.char_length(digits(v)).between(13, 19) & F.call_function("luhn_check", digits(v))),
        F.when(text.contains("+"), places(text, PHONE, "phone", lambda v: F.char_length(digits(v)).between(9, 15))).otherwise(none))


def near(text: Column, span: Column) -> Column:
    """The terms on either side of a span."""
    first = F.greatest(span["start"] - REACH_CHARS, F.lit(0))
    before = F.regexp_extract_all(F.substring(text, first + 1, span["start"] - first), F.lit(TERM), F.lit(0))
    after = F.regexp_extract_all(F.substring(text, span["end"] + 1, F.lit(REACH_CHARS)), F.lit(TERM), F.lit(0))
    return F.concat(F.reverse(F.slice(F.reverse(before), 1, REACH)), F.slice(after, 1, REACH))


def bits_left(n_term: str) -> Column:
    """What stays unknown of an identifier to one who knows a term: its
    information less what the term gives away, which is -log2 p(c|t)."""
    return -F.log2(F.col("n_both") / (F.col(n_term) + UNSEEN))


def telling_terms(rows: DataFrame) -> DataFrame:
    """`text_hash` and `terms`: for every text the terms in it that give an
    identifier of the corpus away.  Texts without one are left out."""
    def sight(span: Column) -> Column:
        named = F.when(span["kind"] == "email", F.lower(span["value"])).otherwise(digits(span["value"]))
        return F.struct(F.xxhash64(span["kind"], named).alias("entity"), near(F.col("text"), span).alias("near"))

    # Copies of a text tell nothing new and count once.
    seen = written(rows.filter(F.size("found") > 0).select(F.xxhash64("text").alias("text_hash"), F.transform("found", sight).alias("sights"))
                   .dropDuplicates(["text_hash"]), "identifiers-seen")
    # Texts that hold a term beside any identifier: no more than hold it at all.
    beside_any = (seen.select(F.explode(F.array_distinct(F.flatten("sights.near"))).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("n_any")))
    pairs = F.array_distinct(F.flatten(F.transform("sights", lambda s: F.transform(s["near"], lambda t: F.struct(s["entity"].alias("entity"), t.alias("term"))))))
    beside = seen.select(F.explode(pairs).alias("pair")).groupBy("pair.entity", "pair.term").agg(F.count("*").alias("n_both"))
    # A word as common as "the" stands beside many identifiers and tells none.
    beside = written(beside.join(beside_any, "term").filter(bits_left("n_any") < BITS_LEFT), "terms-beside")
    terms = small_side(written(beside.select("term").distinct(), "candidate-terms"))
    holders = written(rows.select(F.xxhash64("text").alias("text_hash"), F.explode_outer(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
                      .join(terms, "term").select("text_hash", "term").distinct(), "term-holders")
    spread = holders.groupBy("term").agg(F.count("*").alias("n_term"))
    telling = (beside.join(spread, "term").filter(bits_left("n_term") < BITS_LEFT)
               .select("term").distinct())
    return written(holders.join(telling, "term").groupBy("text_hash").agg(F.sort_array(F.collect_set("term")).alias("terms")), "telling-terms")


def found(documents: DataFrame) -> DataFrame:
    """Every document as `row` with its `text`, the identifiers in it (`found`)
    and the other terms that give one away (`telling`).

    Null and empty texts hold none; repeated rows give repeated results; an
    empty table gives an empty result; input columns of any name stay within
    `row`.
    """
    rows = kept_whole(documents).withColumn("found", once(identifiers(F.col("text"))))
    terms = small_side(telling_terms(rows))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    apart = F.filter(places(F.col("text"), pattern, "term"), lambda t: ~F.exists("found", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    return (rows.withColumn("text_hash", F.xxhash64("text")).join(terms, "text_hash", "left")
            .withColumn("telling", F.when(F.col("terms").isNotNull(), apart).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")))
            .drop("text_hash", "terms"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hidden(text: Column, spans: Column) -> Column:
    """The text with the name of its kind in place of each span; spans that
    overlap are hidden as one."""
    kind = "struct<at:int,parts:array<string>>"

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.when(s["start"] >= done["at"], F.array(gap, F.concat(F.lit("["), s["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], more).alias("parts")).cast(kind)

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(kind), step,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """All rows and columns of `documents`, with every identifier and telling
    term in `text` replaced by its kind."""
    rows = found(documents).withColumn("text", hidden(F.col("text"), F.concat("found", "telling")))
    return with_new_text(rows, documents.columns)
