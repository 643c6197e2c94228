"""Reference SQL (DuckDB dialect) for the workload jobs, used by the tests as an oracle."""

ASSIGNMENT_HANDOFFS_SQL = """
WITH given AS (
  SELECT id, what, changed_at FROM bug_history
  WHERE attribute = 'assigned_to' AND what IS NOT NULL
    AND id IN (SELECT id FROM bug_reports WHERE current_status = 'RESOLVED')
), takers AS (
  SELECT id, what AS taker FROM given
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, what DESC) = 1
), holders AS (SELECT DISTINCT id, what AS holder FROM given),
totals AS (SELECT holder, count(*) AS total FROM holders GROUP BY holder)
SELECT holder, taker, count(*) AS n, count(*) / any_value(total) AS share
FROM holders JOIN takers USING (id) JOIN totals USING (holder) GROUP BY holder, taker
"""

# Looks up the status of every report at the end of every month.
MONTHLY_BACKLOG_SQL = """
WITH reports AS (SELECT DISTINCT id, opening FROM bug_reports),
changes AS (
  SELECT id, changed_at, max(what) AS status FROM bug_history
  WHERE attribute = 'bug_status' AND what IS NOT NULL AND id IN (SELECT id FROM reports) GROUP BY id, changed_at
), products AS (
  SELECT id, what AS product FROM bug_history WHERE attribute = 'product' AND what IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, what) = 1
), span AS (
  SELECT min(opening) AS low, greatest(max(opening), (SELECT max(changed_at) FROM changes)) AS high FROM reports
), months AS (
  SELECT unnest(generate_series(date_trunc('month', make_timestamp(low * 1000000)),
                                date_trunc('month', make_timestamp(high * 1000000)), INTERVAL 1 MONTH)) AS month FROM span
), ends AS (
  SELECT month::DATE AS month, epoch(month)::BIGINT AS start, epoch(month + INTERVAL 1 MONTH)::BIGINT AS stop FROM months
), dated AS (
  SELECT r.id, r.opening, p.product, e.month, e.start, e.stop
  FROM reports r LEFT JOIN products p USING (id) CROSS JOIN ends e
)
SELECT product, month, count(*) FILTER (opening >= start AND opening < stop) AS n_opened,
       count(*) FILTER (opening < stop AND (c.status IS NULL OR c.status IN ('NEW', 'UNCONFIRMED', 'ASSIGNED', 'REOPENED'))) AS n_open
FROM dated d ASOF LEFT JOIN changes c ON d.id = c.id AND d.stop > c.changed_at
GROUP BY product, month
"""
