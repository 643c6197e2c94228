"""New reports arriving as records of a message topic, processed with Structured Streaming.

A record has the columns of a Kafka record: topic, partition, offset,
timestamp, key and value (the report as JSON text). The stream is read from
the earliest offset, either from Kafka or from a folder of record files.

Stateless jobs (parse, clean, route, offsets) run per micro-batch inside
``foreachBatch``. Each attempt at a batch writes a new folder
``<output>/batch_id=<n>/attempt=<id>`` and nothing is ever deleted; readers
take, for every batch, the first attempt whose write committed (``_SUCCESS``).
A batch replayed after a failure or a restart therefore counts once, and with
the checkpoint this gives exactly-once output. The word count with a watermark
keeps the counts of its open panes in the state store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bugsift.functions.json_fields import is_integer, member, optional_integer, optional_string, with_parsed
from bugsift.operators import classify as NB
from bugsift.operators import cleaning as C

FEED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"

# Members of a report record's JSON payload.
INTEGER_MEMBERS = ("opening",)
STRING_MEMBERS = ("reporter", "short_desc", "product", "component", "severity", "priority")
PARSED_COLUMNS = ("partition", "offset", "timestamp", "id", "opening") + STRING_MEMBERS

WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "10 seconds"


@dataclass
class FeedSource:
    """Where the records come from: a folder of record files, or Kafka options."""

    path: str | None = None
    file_format: str = "parquet"
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    kafka_options: dict | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kafka_options is not None:
            raw = (
                spark.readStream.format("kafka")
                .options(**self.kafka_options)
                .option("startingOffsets", "earliest")
                .load()
            )
            return raw.select(
                "topic",
                "partition",
                "offset",
                "timestamp",
                F.col("key").cast("string").alias("key"),
                F.col("value").cast("string").alias("value"),
            )
        reader = spark.readStream.schema(FEED_SCHEMA).format(self.file_format)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.load(self.path)


def table_feed(tables_dir: str, max_files_per_trigger: int | None = None) -> FeedSource:
    """The ``report_feed`` records stored as files in a tables folder."""
    return FeedSource(path=f"{tables_dir.rstrip('/')}/report_feed*.parquet", max_files_per_trigger=max_files_per_trigger)


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def parse_records(records: DataFrame) -> Parsed:
    """Typed reports from record values; null, non-JSON, truncated or string-id records are quarantined."""
    parsed = with_parsed(records, "value")
    valid = F.col("_object") & is_integer("id")
    for name in INTEGER_MEMBERS:
        valid = valid & optional_integer(name)
    for name in STRING_MEMBERS:
        valid = valid & optional_string(name)
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = flagged.where("_valid").select(
        "partition",
        "offset",
        "timestamp",
        member("id", "bigint").alias("id"),
        *[member(name, "bigint").alias(name) for name in INTEGER_MEMBERS],
        *[member(name, "string").alias(name) for name in STRING_MEMBERS],
    )
    return Parsed(rows, flagged.where(~F.col("_valid")).select("partition", "offset", "value"))


def clean_reports(parsed: DataFrame, words: DataFrame) -> DataFrame:
    """(partition, offset, id, tokens): each summary cleaned exactly as the batch corpus is."""
    texts = parsed.select("partition", "offset", "id", F.coalesce("short_desc", F.lit("")).alias("text"))
    return C.build_corpus(texts, words, keys=("partition", "offset", "id"))


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Offsets read from each topic partition in one micro-batch: [from_offset, until_offset)."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    ).select(F.lit(batch_id).cast("long").alias("batch_id"), "topic", "partition", "from_offset", "until_offset")


def raw_words(records: DataFrame) -> DataFrame:
    """(timestamp, word): the record value split at single blanks, empty pieces dropped."""
    return records.select("timestamp", F.explode(F.split("value", " ", -1)).alias("word")).where(F.col("word") != "")


def pane_counts(words: DataFrame) -> DataFrame:
    """(pane_start, word, n): word counts in panes as long as one slide of the windows."""
    counted = words.groupBy(F.window("timestamp", WINDOW_SLIDE), "word").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("window.start").alias("pane_start"), "word", "n")


def windows_of_panes(panes: DataFrame) -> DataFrame:
    """Word counts in 5-minute windows sliding every 10 seconds, from those of panes, however many rows a pane and word have."""
    summed = panes.groupBy("pane_start", "word").agg(F.sum("n").alias("n"))
    spread = summed.select(F.window("pane_start", WINDOW_LENGTH, WINDOW_SLIDE).alias("window"), "word", "n")
    counted = spread.groupBy("window", "word").agg(F.sum("n").alias("n"))
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "n")


def final_watermark(query: StreamingQuery) -> str | None:
    """The event time up to which a finished stream with a watermark has given its results; None if it read no records."""
    progress = query.lastProgress
    return progress["eventTime"].get("watermark") if progress else None


def batch_writer(out_dir: str, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch function writing each named output of a batch to a new attempt folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        for name, df in build(batch, batch_id).items():
            df.write.mode("errorifexists").parquet(f"{out_dir}/{name}/batch_id={batch_id}/attempt={attempt}")

    return write


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """batch id -> path of its first committed attempt, for every batch written below ``folder``."""
    fs, jvm = _filesystem(spark, folder)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(root):
        return {}
    chosen: dict[int, str] = {}
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch_id=")):
            continue
        attempts = sorted(
            a.getPath().toString() for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and a.getPath().getName().startswith("attempt=")
        )
        for attempt in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                chosen[int(name.split("=", 1)[1])] = attempt
                break
    return chosen


def run_batches(
    stream: DataFrame,
    out_dir: str,
    build: Callable[[DataFrame, int], dict[str, DataFrame]],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a micro-batch query whose batches are written by ``build``."""
    writer = stream.writeStream.foreachBatch(batch_writer(out_dir, build)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, name: str, columns: tuple[str, ...], schema: str) -> DataFrame:
    """All batches of one output, one committed attempt each; an output no batch wrote is empty."""
    paths = list(committed_batches(spark, f"{out_dir}/{name}").values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*columns)


def read_latest_batch(spark: SparkSession, out_dir: str, name: str, columns: tuple[str, ...], schema: str) -> DataFrame:
    """The output of the last committed batch (for complete-mode results, where it holds everything)."""
    batches = committed_batches(spark, f"{out_dir}/{name}")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[max(batches)]).select(*columns)


PARSED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, id bigint, opening bigint, reporter string, "
    "short_desc string, product string, component string, severity string, priority string"
)


def parse_batches(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    parsed = parse_records(batch)
    return {"reports": parsed.rows, "quarantine": parsed.quarantine}


def start_parse(
    spark: SparkSession,
    source: FeedSource,
    out_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse the feed into ``<out_dir>/reports`` and ``<out_dir>/quarantine``, checkpointed in ``<out_dir>/_checkpoint``."""
    return run_batches(source.read(spark), out_dir, parse_batches, f"{out_dir}/_checkpoint", available_now)


def parsed_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, out_dir, "reports", PARSED_COLUMNS, PARSED_SCHEMA)


def stop_after_batches(query: StreamingQuery, batches: int, timeout_seconds: float = 300.0) -> None:
    """Stop ``query`` once it has completed at least ``batches`` micro-batches (or finished)."""
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < deadline:
        progress = query.recentProgress
        done = {p["batchId"] for p in progress if p.get("numInputRows", 0) > 0}
        if len(done) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def resume_parse(spark: SparkSession, source: FeedSource, out_dir: str, first_batches: int = 1) -> DataFrame:
    """Parse the feed, stop after ``first_batches`` micro-batches, restart from the checkpoint and finish."""
    first = start_parse(spark, source, out_dir, available_now=False)
    stop_after_batches(first, first_batches)
    start_parse(spark, source, out_dir, available_now=True).awaitTermination()
    return parsed_output(spark, out_dir)


@dataclass
class Router:
    """A naive Bayes model trained in batch, loaded once, and the assignee of each cluster."""

    model: NB.NaiveBayesModel
    assignees: DataFrame
    classes: list[tuple[int, float, float]]

    def route(self, cleaned: DataFrame) -> DataFrame:
        keys = ("partition", "offset", "id")
        tf = (
            cleaned.select(*keys, F.explode("tokens").alias("term"))
            .groupBy(*keys, "term")
            .agg(F.count(F.lit(1)).alias("tf"))
        )
        predicted = NB.predict(tf, cleaned.select(*keys), self.model, keys=keys, classes=self.classes)
        return NB.suggest_assignee(predicted, self.assignees, keys=keys)
