"""Streaming jobs over the report topic; each runs until the topic is consumed and returns its output.

Every run writes to its own output folder (with its checkpoint) below the
shared checkpoint folder, and reads the records from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.operators import classify as NB
from bugsift.operators import cleaning as C
from bugsift.operators.attributes import RESOLVED, SCORED_ATTRIBUTES
from bugsift.plans.match_jobs import ClassifierRun
from bugsift.session import fresh_folder, small_side
from bugsift.sources import tables
from bugsift.streaming import feed as S


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary word list, read once per stream and broadcast when its size is proven small."""
    words = C.word_list(tables.word_lists(spark, tables_dir), C.DICTIONARY)
    return small_side(words.select(F.lit(C.DICTIONARY).alias("list"), "word"))


def stream_parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every record of the topic into typed reports; bad records are quarantined."""
    out = fresh_folder(spark, "stream-parse")
    S.start_parse(spark, S.table_feed(tables_dir), out).awaitTermination()
    return S.parsed_output(spark, out)


def stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the summary of every arriving report with the batch cleaning rules."""
    out = fresh_folder(spark, "stream-clean")
    words = _dictionary(spark, tables_dir)

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed = S.parse_records(batch)
        return {"clean": S.clean_reports(parsed.rows, words), "quarantine": parsed.quarantine}

    S.run_batches(S.table_feed(tables_dir).read(spark), out, build, f"{out}/_checkpoint").awaitTermination()
    return S.read_output(
        spark, out, "clean", ("partition", "offset", "id", "tokens"),
        "partition int, offset bigint, id bigint, tokens array<string>",
    )


def stream_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset range read from each topic partition in each micro-batch."""
    out = fresh_folder(spark, "stream-offsets")

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"offsets": S.offset_ranges(batch, batch_id)}

    S.run_batches(S.table_feed(tables_dir).read(spark), out, build, f"{out}/_checkpoint").awaitTermination()
    return S.read_output(
        spark, out, "offsets", ("batch_id", "topic", "partition", "from_offset", "until_offset"),
        "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint",
    )


def stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every micro-batch, unchanged, in a Parquet folder (exactly-once file sink)."""
    out = fresh_folder(spark, "stream-sink")
    query = (
        S.table_feed(tables_dir).read(spark)
        .writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(S.FEED_SCHEMA).parquet(f"{out}/records")


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word counts in 5-minute event-time windows sliding every 10 seconds, over all records.

    Each micro-batch adds its own counts per 10-second pane, and reading sums them into windows. So the stream keeps no
    state, writes nothing twice, and a late record still counts in all of its windows.
    """
    out = fresh_folder(spark, "stream-word-counts")

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"panes": S.pane_counts(S.raw_words(batch))}

    S.run_batches(S.table_feed(tables_dir).read(spark), out, build, f"{out}/_checkpoint").awaitTermination()
    panes = S.read_output(spark, out, "panes", ("pane_start", "word", "n"), "pane_start timestamp, word string, n bigint")
    return S.windows_of_panes(panes)


def stream_word_counts_watermarked(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Sliding-window word counts with a watermark: windows are final once the watermark passes them,
    state for older panes is dropped, and records later than the watermark are ignored.

    The stream counts each record once, in its 10-second pane, not in each of its thirty windows. Reading sums the final
    panes into windows.
    """
    out = fresh_folder(spark, "stream-word-counts-watermarked")
    words = S.raw_words(S.table_feed(tables_dir).read(spark)).withWatermark("timestamp", delay)
    query = (
        S.pane_counts(words)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/panes")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    panes = spark.read.schema("pane_start timestamp, word string, n bigint").parquet(f"{out}/panes")
    # A window that ends later still lacks panes.
    return S.windows_of_panes(panes).where(F.col("window_end") <= F.lit(S.final_watermark(query)).cast("timestamp"))


def stream_route_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each arriving report to a cluster and a likely assignee with the stored, batch-trained model."""
    return _routes(spark, tables_dir, ClassifierRun(spark, tables_dir))


def _routes(spark: SparkSession, tables_dir: str, run: ClassifierRun) -> DataFrame:
    out = fresh_folder(spark, "stream-route")
    router = S.Router(run.model, run.assignees, run.model.class_rows())
    words = _dictionary(spark, tables_dir)

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed = S.parse_records(batch)
        return {"routes": router.route(S.clean_reports(parsed.rows, words))}

    S.run_batches(S.table_feed(tables_dir).read(spark), out, build, f"{out}/_checkpoint").awaitTermination()
    return S.read_output(
        spark, out, "routes", ("partition", "offset", "id", "cluster", "assignee"),
        "partition int, offset bigint, id bigint, cluster int, assignee string",
    )


def stream_route_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an arriving report was routed to the cluster that it belongs to once it is resolved.

    Labels come from the later state of the reports and never reach the classifier. One row: (n_labelled, accuracy).
    """
    run = ClassifierRun(spark, tables_dir)
    routes = _routes(spark, tables_dir, run).select("id", F.col("cluster").alias("prediction"))
    resolved = tables.later_reports(spark, tables_dir).where(F.col("current_status") == RESOLVED)
    labels = run.report_model.clusters_of(resolved.select("id", *SCORED_ATTRIBUTES))
    judged = routes.join(labels.select("id", F.col("cluster").alias("label")), "id")
    return NB.accuracy(judged).withColumnRenamed("n_test", "n_labelled")
