"""Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests as an oracle."""

from __future__ import annotations

_INT = "('BIGINT', 'UBIGINT')"

_HEADER_LINES = r"""header_lines AS (
  SELECT file, line_no, line FROM export_lines
  WHERE regexp_extract(file, '([^/]*)$', 1) = 'reports.json' AND NOT regexp_full_match(line, '\s*')
)"""

_LOG_LINES = r"""log_lines AS (
  SELECT regexp_extract(regexp_extract(file, '([^/]*)$', 1), '^(.*)\.json$', 1) AS attribute, file, line_no, line
  FROM export_lines WHERE NOT regexp_full_match(line, '\s*')
),
logs AS (
  SELECT * FROM log_lines WHERE attribute IN ('assigned_to', 'cc', 'bug_status', 'priority', 'severity', 'product',
                                             'component', 'op_sys', 'version', 'short_desc', 'resolution')
)"""


def _optional(member: str, types: str) -> str:
    return f"coalesce(json_type(line, '$.{member}') IN {types}, true)"


_INT_OR_NULL = "('BIGINT', 'UBIGINT', 'NULL')"
_STRING_OR_NULL = "('VARCHAR', 'NULL')"

_OBJECT = "json_valid(line) AND json_type(line) = 'OBJECT'"

_VALID_HEADER = " AND ".join(
    [_OBJECT, f"coalesce(json_type(line, '$.id') IN {_INT}, false)", _optional("opening", _INT_OR_NULL)]
    + [_optional(m, _STRING_OR_NULL) for m in ("reporter", "current_status", "current_resolution")]
)

_VALID_CHANGE = " AND ".join(
    [_OBJECT, f"coalesce(json_type(line, '$.id') IN {_INT}, false)", _optional("when", _INT_OR_NULL)]
    + [_optional(m, _STRING_OR_NULL) for m in ("what", "who")]
)

VALID_REPORT_CTES = f"""{_HEADER_LINES},
valid_reports AS (
  SELECT file, line_no,
         CAST(json_extract(line, '$.id') AS BIGINT) AS id,
         CAST(json_extract(line, '$.opening') AS BIGINT) AS opening,
         json_extract_string(line, '$.reporter') AS reporter,
         json_extract_string(line, '$.current_status') AS current_status,
         json_extract_string(line, '$.current_resolution') AS current_resolution
  FROM header_lines WHERE {_VALID_HEADER}
)"""

VALID_CHANGE_CTES = f"""{_LOG_LINES},
valid_changes AS (
  SELECT attribute,
         CAST(json_extract(line, '$.id') AS BIGINT) AS id,
         CAST(json_extract(line, '$.when') AS BIGINT) AS changed_at,
         json_extract_string(line, '$.what') AS what,
         json_extract_string(line, '$.who') AS who,
         file, line_no
  FROM logs WHERE {_VALID_CHANGE}
)"""

INGEST_REPORTS_SQL = f"WITH {VALID_REPORT_CTES} SELECT * FROM valid_reports"

INGEST_HISTORY_SQL = f"WITH {VALID_CHANGE_CTES} SELECT * FROM valid_changes"

INGEST_REPORTS_INFERRED_SQL = rf"""WITH {_HEADER_LINES},
objects AS (SELECT * FROM header_lines WHERE {_OBJECT}),
typed AS (
  SELECT file, line_no,
    CASE WHEN json_type(line, '$.id') IN {_INT} THEN TRY_CAST(json_extract(line, '$.id') AS BIGINT)
         WHEN json_type(line, '$.id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.id'), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(json_extract_string(line, '$.id'), '[+-]?[0-9]+') AS BIGINT) END AS id,
    CASE WHEN json_type(line, '$.opening') IN {_INT} THEN TRY_CAST(json_extract(line, '$.opening') AS BIGINT)
         WHEN json_type(line, '$.opening') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.opening'), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(json_extract_string(line, '$.opening'), '[+-]?[0-9]+') AS BIGINT) END AS opening,
    CASE WHEN json_type(line, '$.reporter') = 'VARCHAR' THEN json_extract_string(line, '$.reporter') END AS reporter,
    CASE WHEN json_type(line, '$.current_status') = 'VARCHAR' THEN json_extract_string(line, '$.current_status') END
      AS current_status,
    CASE WHEN json_type(line, '$.current_resolution') = 'VARCHAR'
         THEN json_extract_string(line, '$.current_resolution') END AS current_resolution
  FROM objects
)
SELECT * FROM typed WHERE id IS NOT NULL"""

MERGE_EXPORT_REPORTS_SQL = f"""WITH {VALID_REPORT_CTES},
candidates AS (
  SELECT id, opening, reporter, current_status, current_resolution, 0 AS src, NULL AS file, NULL AS line_no
  FROM (SELECT DISTINCT * FROM bug_reports)
  UNION ALL
  SELECT id, opening, reporter, current_status, current_resolution, 1, file, line_no FROM valid_reports
)
SELECT id, opening, reporter, current_status, current_resolution FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, file DESC, line_no DESC) AS r FROM candidates
) WHERE r = 1"""

APPEND_EXPORT_HISTORY_SQL = f"""WITH {VALID_CHANGE_CTES}
SELECT DISTINCT attribute, id, changed_at, what, who FROM (
  SELECT attribute, id, changed_at, what, who FROM bug_history
  UNION ALL SELECT attribute, id, changed_at, what, who FROM valid_changes
)"""
