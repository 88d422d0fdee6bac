"""Selection of documents that read like trusted ones.

Two multinomials over hashed word and word-pair counts are estimated, one from
all documents and one from those that people have marked as good.  A document's
score is the mean log-likelihood ratio of its own n-grams, so length does not
matter, and a fixed threshold decides: the same document gets the same verdict
in every run.  A second ratio, of toxic against all documents, looks only at
tokens that are surely more common in toxic ones, so that a few insults weigh in
a long text.  Plain counts first set aside texts that are very short or mostly
repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.native import kept_whole, once, words_of
from roadpulse.llm.shared import small_side, written

BUCKETS = 1 << 14
#: Counts that the trusted multinomial is given beforehand, per bucket on
#: average, in the proportions of the whole corpus.
PRIOR = 4
#: Nats per n-gram by which a text may be less likely under the trusted model.
THRESHOLD = -0.1

TOXIC_BUCKETS = 1 << 18
#: Standard errors and nats by which a token's ratio must exceed 0 to count.
SURE, MARGIN = 3, 0.5
#: Steps in which a token's weight is kept, one byte for each bucket.
STEPS_PER_NAT = 25
#: Nats per token beyond which a text is toxic.
TOXIC_THRESHOLD = 0.004

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

TOKEN = r"[\p{L}\p{N}_]++|[^\p{L}\p{N}_\s]++"


def repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(order: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            return (x["hash"] == F.get(order, i - 1)["hash"]) | (x["hash"] == F.get(order, i + 1)["hash"])

        starts = F.sort_array(F.transform(F.filter(order, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["at"]))
        # A variable of its own keeps the list from being built anew for each element.
        return F.transform(F.array(starts), lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, n: total + n))[0]

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(F.array(placed), covered)[0])


def with_following(hashes: str, *distances: int) -> Column:
    """Each hash combined with those that stand so many places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in distances]))


def with_counts(rows: DataFrame) -> DataFrame:
    """Adds the plain counts of each text and whether they rule it out."""
    text = F.col("text")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = (rows.withColumn("words", words_of(text))
            .select("row", "text", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
                    F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))
    # Hashes of four words, then of two such runs.
    rows = rows.withColumn("hashes", with_following("hashes", 1, 2, 3)).withColumn("hashes", with_following("hashes", 4))
    windows = F.slice("hashes", F.lit(1), F.greatest(F.col("n_words") - REPEAT_WINDOW + 1, F.lit(0)))
    return (rows.select("row", "text", F.col("n_words").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
                        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                        lines.alias("lines"), windows.alias("windows"))
            .select("row", "text", "n_words", "word_chars", "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    once(repeated_words(F.col("windows")).cast("long")).alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def with_grams(rows: DataFrame) -> DataFrame:
    """Adds `grams`: hashes of all tokens and of neighbouring pairs.  Marks such
    as `$$$` are tokens of their own."""
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    return (rows.withColumn("tokens", F.transform(tokens, lambda t: F.xxhash64(t)))
            .withColumn("grams", F.concat("tokens", with_following("tokens", 1))).drop("tokens"))


def toxic_bucket(token: Column) -> Column:
    return token.bitwiseAND(F.lit(TOXIC_BUCKETS - 1)).cast("int")


def learned(documents: DataFrame, trusted: DataFrame, toxic: DataFrame | None) -> tuple[Column, Column | None]:
    """The log-likelihood ratio of every bucket under trusted documents, and the
    weight of every token bucket under toxic ones (None without any), both
    estimated from all documents, as a constant array and constant bytes."""
    def marked(ids: DataFrame, mark: str) -> DataFrame:
        return ids.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(mark).alias("mark")).dropna()

    marks = marked(trusted, "good") if toxic is None else marked(trusted, "good").union(marked(toxic, "toxic"))
    marks = small_side(written(marks.groupBy("doc_id").agg(*[F.max(F.when(F.col("mark") == m, 1)).alias(m) for m in ("good", "toxic")]), "marked"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    codes = F.transform("grams", bucket)
    if toxic is not None:  # behind the grams, each token once for its document
        tokens = F.slice("grams", F.lit(1), (F.size("grams") / 2).cast("int"))
        codes = F.concat(codes, F.transform(F.array_distinct(F.transform(tokens, toxic_bucket)), lambda b: b + BUCKETS))
    counts = written(with_grams(texts.join(marks, "doc_id", "left")).select("good", "toxic", F.explode_outer(codes).alias("bucket"))
                     .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("n_good"), F.count("toxic").alias("n_toxic")),
                     "bucket-counts")
    return trusted_ratios(counts), None if toxic is None else toxic_weights(counts.filter(F.col("bucket") >= BUCKETS))


def trusted_ratios(counts: DataFrame) -> Column:
    every = (counts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0))
    prior = PRIOR * BUCKETS

    def ratio(x: Column) -> Column:
        share = x["n"] / F.col("total")
        return F.when(x["n"] == 0, 0.0).otherwise(
            F.log((x["n_good"] + prior * share) / (F.col("total_good") + prior) / share))

    found = (every.agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "n_good"))).alias("counts"),
                       F.sum("n").alias("total"), F.sum("n_good").alias("total_good"))
             .select(F.array_join(F.transform("counts", lambda x: F.format_string("%.5f", ratio(x))), ",")))
    return F.split(F.lit(found.first()[0]), ",").cast("array<double>")


def toxic_weights(counts: DataFrame) -> Column:
    """The nats by which each bucket's ratio surely exceeds the margin, else 0."""
    total, total_toxic = counts.agg(F.sum("n"), F.sum("n_toxic")).first()
    ratio = F.log(F.col("n_toxic") / (total_toxic or 1) / (F.col("n") / (total or 1)))
    found = counts.filter("n_toxic > 0").select((F.col("bucket") - BUCKETS).alias("at"), (ratio - SURE / F.sqrt("n_toxic") - MARGIN).alias("weight"))
    weights = bytearray(TOXIC_BUCKETS)
    for r in found.filter("weight > 0").collect():  # no more than there are buckets
        weights[r.at] = min(127, round(r.weight * STEPS_PER_NAT))
    return F.lit(bytes(weights))


def toxic_weight(weights: Column, token: Column) -> Column:
    return F.ascii(F.substring(weights, toxic_bucket(token) + 1, F.lit(1)).cast("string")) / STEPS_PER_NAT


def judged(documents: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """Every document as `row` with its plain counts, `score`, `toxicity` and
    `kept`.

    `trusted` and `toxic` name documents by `doc_id`; without any trusted ones,
    all scores are 0, without toxic ones all toxicities, and the rest decides.
    Null and empty texts have no words and fail.  Very long texts are judged
    whole.  Repeated rows are judged alike; an empty table gives an empty
    result; input columns of any name stay within `row`.
    """
    ratios, weights = learned(documents, trusted, toxic)
    n = F.size("grams")

    def mean(values: Column, number: Column) -> Column:
        return F.when(n > 0, F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / number).otherwise(0.0)

    tokens = F.slice("grams", F.lit(1), (n / 2).cast("int"))
    toxicity = F.lit(0.0) if weights is None else mean(F.transform(tokens, lambda t: toxic_weight(weights, t)), n / 2)
    return (with_grams(with_counts(kept_whole(documents)))
            .withColumn("means", once(F.struct(mean(F.transform("grams", lambda g: F.get(ratios, bucket(g))), n).alias("score"),
                                               toxicity.alias("toxicity"))))
            .withColumns({"score": F.col("means.score"), "toxicity": F.col("means.toxicity")})
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD) & (F.col("toxicity") <= TOXIC_THRESHOLD))
            .drop("text", "grams", "means"))


def keep_good(documents: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """The rows of `documents` that `judged` keeps, with all their columns."""
    return judged(documents, trusted, toxic).filter("kept").select("row.*")
