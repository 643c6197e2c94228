"""Reference SQL (DuckDB dialect) for the streaming jobs' final output, used by the tests as an oracle."""

from __future__ import annotations

_STRING_MEMBERS = ("reporter", "short_desc", "product", "component", "severity", "priority")

_VALID_RECORD = " AND ".join(
    [
        "value IS NOT NULL",
        "json_valid(value)",
        "json_type(value) = 'OBJECT'",
        "coalesce(json_type(value, '$.id') IN ('BIGINT', 'UBIGINT'), false)",
        "coalesce(json_type(value, '$.opening') IN ('BIGINT', 'UBIGINT', 'NULL'), true)",
    ]
    + [f"coalesce(json_type(value, '$.{m}') IN ('VARCHAR', 'NULL'), true)" for m in _STRING_MEMBERS]
)

STREAM_PARSE_REPORTS_SQL = f"""SELECT partition, "offset", "timestamp",
       CAST(json_extract(value, '$.id') AS BIGINT) AS id,
       CAST(json_extract(value, '$.opening') AS BIGINT) AS opening,
       {", ".join(f"json_extract_string(value, '$.{m}') AS {m}" for m in _STRING_MEMBERS)}
FROM report_feed WHERE {_VALID_RECORD}"""

STREAM_SINK_SQL = 'SELECT topic, partition, "offset", "timestamp", key, value FROM report_feed'

STREAM_WORD_COUNTS_SQL = """WITH words AS (
  SELECT "timestamp" AS ts, unnest(string_split(value, ' ')) AS word FROM report_feed WHERE value IS NOT NULL
),
placed AS (
  SELECT word, CAST(floor(epoch_us(ts) / 10000000) * 10 - k * 10 AS BIGINT) AS start_s
  FROM words CROSS JOIN range(30) AS r(k) WHERE word <> ''
)
SELECT make_timestamp(start_s * 1000000) AS window_start, make_timestamp((start_s + 300) * 1000000) AS window_end,
       word, count(*) AS n
FROM placed GROUP BY start_s, word"""
