"""Topic transports: where messages are published and read from.

A transport publishes ``(topic, key, value)`` rows and reads them back as a
message log ``(seq, topic, key, published_at, payload)``, either as a bounded
frame or as a stream.  ``seq`` is the stream position: larger is later, and it
is the order replication applies.

* :class:`FileTopics` keeps the log as Parquet on shared storage,
  partitioned by topic.  It is the offline transport.
* :class:`LandedLog` reads an existing log file (such as a landed change
  stream) without copying it.
* :class:`KafkaTopics` maps the same calls onto Spark's Kafka source and sink
  (offset as ``seq``, message timestamp as ``published_at``); its offsets
  count within a ``partition``, which is kept beside them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources import scratch

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("published_at", T.TimestampNTZType(), True),
    T.StructField("payload", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
])
LOG_COLUMNS = ["seq", "topic", "key", "published_at", "payload"]


def _select_topics(df: DataFrame, topics: list[str] | None) -> DataFrame:
    return df if not topics else df.where(F.col("topic").isin(*topics))


@dataclass
class FileTopics:
    """A Parquet message log under ``root``, one folder per topic."""

    root: str
    max_rows_per_file: int | None = None

    @property
    def _mark(self) -> str:
        return f"{self.root.rstrip('/')}.position"

    def _last_seq(self, spark: SparkSession) -> int:
        """The position of the newest message, as the last publish noted it.
        Only if that one was cut off is it looked up among its own messages."""
        state, _, position = (scratch.read_text(spark, self._mark) or "open 0").partition(" ")
        if state == "closed" or not scratch.exists(spark, self.root):
            return int(position)
        later = spark.read.schema(LOG_SCHEMA).parquet(self.root).where(F.col("seq") > int(position))
        return int(later.agg(F.max("seq")).first()[0] or position)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Append ``(topic, key, value)`` rows; each gets a position after all
        earlier messages.  Returns the new messages as read back.  One publisher
        writes to a log at a time."""
        spark, written = messages.sparkSession, Observation()
        base = self._last_seq(spark)
        out = messages.select(
            (F.lit(base + 1) + F.monotonically_increasing_id()).alias("seq"),
            F.col("topic"), F.col("key"),
            F.localtimestamp().cast("timestamp_ntz").alias("published_at"),
            F.col("value").alias("payload"),
        ).observe(written, F.max("seq").alias("last"))
        w = out.write.mode("append").partitionBy("topic")
        if self.max_rows_per_file:
            w = w.option("maxRecordsPerFile", self.max_rows_per_file)
        scratch.write_text(spark, self._mark, f"open {base}")
        w.parquet(self.root)
        scratch.write_text(spark, self._mark, f"closed {written.get['last'] or base}")
        return self.read(spark).where(F.col("seq") > base)

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        df = spark.read.schema(LOG_SCHEMA).parquet(self.root).select(*LOG_COLUMNS)
        return _select_topics(df, topics)

    def subscribe(self, spark: SparkSession, topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
        path = self.root
        if topics and len(topics) == 1:
            # One topic reads only its own folder, so each trigger's files hold only its rows.
            path = f"{self.root}/topic={topics[0]}"
            r = spark.readStream.schema(T.StructType([f for f in LOG_SCHEMA.fields if f.name != "topic"]))
            if max_files_per_trigger:
                r = r.option("maxFilesPerTrigger", max_files_per_trigger)
            return r.parquet(path).select("seq", F.lit(topics[0]).alias("topic"), "key", "published_at", "payload")
        r = spark.readStream.schema(LOG_SCHEMA).option("basePath", self.root)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return _select_topics(r.parquet(path).select(*LOG_COLUMNS), topics)


@dataclass
class LandedLog:
    """An existing message log ``(seq, topic, published_at, payload)``, a Parquet
    file or a folder of them."""

    path: str

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        df = spark.read.parquet(self.path).select("seq", "topic", F.lit(None).cast("string").alias("key"),
                                                  "published_at", "payload")
        return _select_topics(df, topics)

    def subscribe(self, spark: SparkSession, topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
        r, folder = spark.readStream.schema(spark.read.parquet(self.path).schema), self.path
        if not scratch.is_dir(spark, self.path):
            # A stream reads folders: take the file's own and leave out all else in it.
            folder, _, name = self.path.rpartition("/")
            r = r.option("pathGlobFilter", name)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        df = r.parquet(folder).select("seq", "topic", F.lit(None).cast("string").alias("key"),
                                      "published_at", "payload")
        return _select_topics(df, topics)

    def position_at(self, spark: SparkSession, topic: str, share: float = 0.5) -> int:
        """The smallest position up to which a topic holds this share of its
        messages, each counted once.  Positions are counted in 1,000 bands, of
        which the right one is divided again, so no task sorts them all."""
        seq = self.read(spark, [topic]).select("seq").distinct()
        low, high, n = seq.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
        if not n:
            return 0
        wanted = max(1, math.ceil(share * n))
        while low < high:
            width = (high - low) // 1000 + 1
            band = F.floor((F.col("seq") - low) / width)
            counts = dict(map(tuple, seq.where(F.col("seq").between(low, high)).groupBy(band).count().collect()))
            for k in sorted(counts):
                if wanted <= counts[k]:
                    low, high = low + k * width, min(high, low + (k + 1) * width - 1)
                    break
                wanted -= counts[k]
        return low

    def stage(self, spark: SparkSession, root: str, rows_per_file: int | None = None,
              topics: list[str] | None = None, after: int | None = None, until: int | None = None) -> FileTopics:
        """Copy the log into a :class:`FileTopics` whose files hold at most
        ``rows_per_file`` rows, so a stream reading one file per trigger gets
        bounded batches.  Positions are kept; ``after`` and ``until`` (inclusive)
        bound them, so that a log can be staged in parts."""
        rows = self.read(spark, topics)
        if after is not None:
            rows = rows.where(F.col("seq") > after)
        if until is not None:
            rows = rows.where(F.col("seq") <= until)
        w = rows.write.mode("append").partitionBy("topic")
        if rows_per_file:
            w = w.option("maxRecordsPerFile", rows_per_file)
        w.parquet(root)
        return FileTopics(root)


@dataclass
class KafkaTopics:
    """Spark's Kafka connector behind the same calls.  The message key is the
    folded primary key, so all versions of a row share a partition and their
    offsets order them."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> DataFrame:
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).options(**self.options).save())
        return messages

    def _shape(self, df: DataFrame) -> DataFrame:
        return df.select(F.col("offset").alias("seq"), "topic", "partition", F.col("key").cast("string").alias("key"),
                         F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
                         F.col("value").cast("string").alias("payload"))

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        return self._shape(spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                           .option("subscribe", ",".join(topics or [])).options(**self.options).load())

    def subscribe(self, spark: SparkSession, topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None,
                  starting: str = "latest") -> DataFrame:
        r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("subscribe", ",".join(topics or [])).option("startingOffsets", starting))
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return self._shape(r.options(**self.options).load())
