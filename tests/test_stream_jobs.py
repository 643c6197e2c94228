"""Streaming jobs: final outputs against reference SQL, laws, and stream-equals-batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from bugsift.operators import cleaning as C
from bugsift.operators.attributes import report_text
from bugsift.plans import stream_jobs as SJ
from bugsift.plans import stream_sql as S
from bugsift.plans.report_model import ReportModel
from bugsift.sources import tables
from bugsift.streaming import feed as FEED

from .compare import assert_matches, normalise


def test_parse_reports(spark, sf001):
    assert_matches(SJ.stream_parse_reports(spark, sf001), sf001, S.STREAM_PARSE_REPORTS_SQL)


def test_sink_keeps_every_record(spark, sf001):
    assert_matches(SJ.stream_sink(spark, sf001), sf001, S.STREAM_SINK_SQL)


def test_word_counts(spark, sf001):
    assert_matches(SJ.stream_word_counts(spark, sf001), sf001, S.STREAM_WORD_COUNTS_SQL)


def test_offsets_cover_each_partition(spark, sf001):
    rows = SJ.stream_offsets(spark, sf001).collect()
    feed = spark.read.parquet(f"{sf001}/report_feed.parquet")
    top = {r["partition"]: r["m"] for r in feed.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    by_partition: dict[int, list] = {}
    for r in rows:
        assert r["from_offset"] < r["until_offset"]
        by_partition.setdefault(r["partition"], []).append((r["batch_id"], r["from_offset"], r["until_offset"]))
    assert set(by_partition) == set(top)
    for p, ranges in by_partition.items():
        ranges.sort()
        assert ranges[0][1] == 0 and ranges[-1][2] == top[p] + 1
        for a, b in zip(ranges, ranges[1:]):
            assert a[2] == b[1]


def test_clean_equals_batch_cleaning(spark, sf001):
    streamed = {(r["partition"], r["offset"]): r["tokens"] for r in SJ.stream_clean(spark, sf001).collect()}
    records = spark.read.parquet(f"{sf001}/report_feed.parquet")
    parsed = FEED.parse_records(records).rows
    texts = parsed.select("partition", "offset", F.coalesce("short_desc", F.lit("")).alias("text"))
    batch = C.build_corpus(texts, tables.word_lists(spark, sf001), keys=("partition", "offset"))
    assert streamed == {(r["partition"], r["offset"]): r["tokens"] for r in batch.collect()}


def test_route_reports_gives_every_parsed_record_a_cluster(spark, sf001):
    routes = SJ.stream_route_reports(spark, sf001).collect()
    parsed = SJ.stream_parse_reports(spark, sf001).count()
    assert len(routes) == parsed
    assert all(r["cluster"] is not None for r in routes)


def test_watermarked_counts_never_exceed_full_counts(spark, sf001):
    full = {(normalise(r["window_start"]), r["word"]): r["n"] for r in SJ.stream_word_counts(spark, sf001).collect()}
    for r in SJ.stream_word_counts_watermarked(spark, sf001).collect():
        assert 0 < r["n"] <= full[(normalise(r["window_start"]), r["word"])]


def test_watermarked_stream_keeps_each_record_once(spark, tmp_path, monkeypatch):
    # Made-up records: the last one moves the watermark to 12:20:05.
    values = [("12:00:03", "a b a"), ("12:00:08", "a"), ("12:00:12", "a"), ("12:19:00", "b"), ("12:30:05", "c")]
    rows = [("t", 0, i, f"2017-01-10 {at}", None, value) for i, (at, value) in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, key string, value string")
    records.withColumn("timestamp", F.col("timestamp").cast("timestamp")).write.parquet(str(tmp_path / "report_feed.parquet"))
    monkeypatch.setattr(SJ, "fresh_folder", lambda spark, name: str(tmp_path / name))
    found = {(normalise(r["window_start"]), r["word"]): r["n"] for r in SJ.stream_word_counts_watermarked(spark, str(tmp_path)).collect()}
    full = SJ.stream_word_counts(spark, str(tmp_path)).where("window_end <= timestamp '2017-01-10 12:20:05'").collect()
    assert found == {(normalise(r["window_start"]), r["word"]): r["n"] for r in full} and len(found) > 60
    panes = spark.read.parquet(str(tmp_path / "stream-word-counts-watermarked" / "panes")).collect()
    assert sorted((r["word"], r["n"]) for r in panes) == [("a", 1), ("a", 3), ("b", 1), ("b", 1)]


def test_parse_reports_on_odd_tables(spark, odd):
    assert_matches(SJ.stream_parse_reports(spark, odd), odd, S.STREAM_PARSE_REPORTS_SQL)


def test_replayed_batch_is_read_once(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    writer = FEED.batch_writer(out, lambda df, _: {"rows": df})
    writer(batch, 0)
    writer(batch, 0)  # the same batch again, as after a failure before the checkpoint commit
    writer(batch.where("k = 2"), 1)
    got = sorted(tuple(r) for r in FEED.read_output(spark, out, "rows", ("k", "v"), "k int, v string").collect())
    assert got == [(1, "a"), (2, "b"), (2, "b")]
    latest = FEED.read_latest_batch(spark, out, "rows", ("k", "v"), "k int, v string").collect()
    assert [tuple(r) for r in latest] == [(2, "b")]


def test_stream_reads_a_folder_table(spark, sf0001, tmp_path):
    records = spark.read.parquet(f"{sf0001}/report_feed.parquet")
    records.repartition(3).write.parquet(str(tmp_path / "report_feed.parquet"))
    assert SJ.stream_sink(spark, str(tmp_path)).count() == SJ.stream_sink(spark, sf0001).count() > 0


def test_route_accuracy_equals_a_direct_calculation(spark, sf001):
    got = SJ.stream_route_accuracy(spark, sf001).first()
    # Labels from tables in which the later reports are ordinary ones, with the model of the original tables.
    m = ReportModel(spark, sf001)
    codes = {(r["attribute"], r["what"]): r["code"] for r in m.codes.collect()}
    topic, frequent = ({r["term"] for r in t.collect()} for t in (m.topic_terms, m.frequent))
    later = spark.read.parquet(f"{sf001}/later_reports.parquet").where("current_status = 'RESOLVED'")
    tokens = {r["id"]: r["tokens"] for r in C.build_corpus(report_text(later), m.words).collect()}
    labels = {}
    for r in later.collect():
        x = sum(codes.get((a, r[a]), 0) for a in ("product", "component", "op_sys", "version"))
        y = 100 * (r["priority"] in ("P1", "P2", "P3")) + 100 * (r["severity"] in ("major", "critical", "enhancement"))
        y += sum(10 * (t in topic) + 10 * (t in frequent) for t in tokens[r["id"]])
        labels[r["id"]] = min(range(len(m.centres)), key=lambda c: (x - m.centres[c][0]) ** 2 + (y - m.centres[c][1]) ** 2)
    routes = [(r["id"], r["cluster"]) for r in SJ.stream_route_reports(spark, sf001).collect() if r["id"] in labels]
    hits = sum(labels[i] == c for i, c in routes)
    assert got["n_labelled"] == len(routes) > 0 and abs(got["accuracy"] - hits / len(routes)) < 1e-12
