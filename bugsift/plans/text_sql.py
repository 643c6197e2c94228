"""Reference SQL (DuckDB dialect) for the text jobs, used by the tests as an oracle.

Each constant is a complete query over the tracker tables registered as views
under their own names (bug_reports, bug_history, word_lists, ...). They state
what the Spark jobs return in plain SQL, step by step.
"""

from __future__ import annotations

from bugsift.functions.text import DELETED_CHARACTERS, NOISE_RULES, URL_PREFIXES

_NOISE = "(?s)" + "|".join(f"(?:{p})" for p in NOISE_RULES.values())
_DELETE = DELETED_CHARACTERS.replace("'", "''")


def _first_values(alias: str, order: str) -> str:
    return f"""{alias} AS (
  SELECT id, attribute, what FROM (
    SELECT id, attribute, what,
           row_number() OVER (PARTITION BY id, attribute ORDER BY {order}) AS rn
    FROM bug_history WHERE what IS NOT NULL
  ) WHERE rn = 1
)"""


def _pivot(attributes: list[str]) -> str:
    return ",\n  ".join(f"max(CASE WHEN f.attribute = '{a}' THEN f.what END) AS {a}" for a in attributes)


SCORED = ["short_desc", "resolution", "priority", "severity", "product", "component", "op_sys", "version"]
SINGLE = ["assigned_to", "bug_status", "priority", "severity", "product", "component", "op_sys", "version",
          "short_desc", "resolution"]

# Resolved reports, their first attribute values and their raw text.
ATTACHED_CTES = f"""resolved AS (
  SELECT DISTINCT id, opening, reporter, current_status, current_resolution
  FROM bug_reports WHERE current_status = 'RESOLVED'
),
{_first_values("first_values", "changed_at, what")},
attached AS (
  SELECT r.id,
  {_pivot(SCORED)}
  FROM (SELECT DISTINCT id FROM resolved) r LEFT JOIN first_values f ON f.id = r.id
  GROUP BY r.id
),
texts AS (
  SELECT id, CASE WHEN short_desc IS NULL AND resolution IS NULL THEN 'no history'
                  ELSE concat_ws(' ', short_desc, resolution) END AS text
  FROM attached
)"""

# Normalised text, positioned pieces and trimmed tokens.
TOKEN_CTES = ATTACHED_CTES + rf""",
normalized AS (SELECT id, translate(lower(text), '{_DELETE}', '') AS text FROM texts),
pieces AS (
  SELECT id, pos, arr[pos + 1] AS token
  FROM (SELECT id, arr, unnest(range(len(arr))) AS pos
        FROM (SELECT id, regexp_split_to_array(text, '[ \n\t\r]') AS arr FROM normalized))
),
trimmed AS (
  SELECT id, pos, regexp_replace(regexp_replace(token, '-?~?,?:?\.?\z', ''), '\A\.?:?,?~?-?', '') AS token
  FROM pieces
)"""

_NOT_NOISE = (
    f"NOT regexp_full_match(token, '{_NOISE}') "
    f"AND NOT (starts_with(token, '{URL_PREFIXES[0]}') OR starts_with(token, '{URL_PREFIXES[1]}'))"
)

# The cleaned corpus: one ordered token list per resolved report.
CORPUS_CTES = TOKEN_CTES + f""",
flagged AS (
  SELECT id, pos, token,
         (token NOT IN (SELECT word FROM word_lists WHERE list = 'dictionary')
          AND length(token) >= 2 AND {_NOT_NOISE}) AS keep
  FROM trimmed
),
corpus AS (
  SELECT a.id, coalesce(k.tokens, []::VARCHAR[]) AS tokens
  FROM attached a
  LEFT JOIN (SELECT id, list(token ORDER BY pos) AS tokens FROM flagged WHERE keep GROUP BY id) k
    ON k.id = a.id
),
corpus_tokens AS (
  SELECT id, pos, tokens[pos + 1] AS term
  FROM (SELECT id, tokens, unnest(range(len(tokens))) AS pos FROM corpus)
),
counts AS (SELECT term, count(*) AS n FROM corpus_tokens GROUP BY term),
vocabulary AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, n FROM counts)"""

RESOLVED_REPORTS_SQL = f"WITH {ATTACHED_CTES} SELECT * FROM resolved"

ATTACH_ATTRIBUTES_SQL = f"WITH {ATTACHED_CTES} SELECT * FROM attached"

LATEST_ATTRIBUTES_SQL = f"""WITH {_first_values("latest_values", "changed_at DESC, what DESC")}
SELECT r.id,
  {_pivot(SINGLE)}
FROM (SELECT DISTINCT id FROM bug_reports) r LEFT JOIN latest_values f ON f.id = r.id
GROUP BY r.id"""

REPORT_TEXT_SQL = f"WITH {ATTACHED_CTES} SELECT * FROM texts"

NORMALIZE_TEXT_SQL = f"WITH {TOKEN_CTES} SELECT * FROM normalized"

TOKENIZE_SQL = f"WITH {TOKEN_CTES} SELECT id, CAST(pos AS INTEGER) AS pos, token FROM pieces"

TRIM_TOKENS_SQL = f"WITH {TOKEN_CTES} SELECT id, CAST(pos AS INTEGER) AS pos, token FROM trimmed"

DROP_DICTIONARY_WORDS_SQL = f"""WITH {TOKEN_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, token FROM trimmed
WHERE token NOT IN (SELECT word FROM word_lists WHERE list = 'dictionary')"""

DROP_STOP_WORDS_SQL = f"""WITH {TOKEN_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, token FROM trimmed
WHERE token NOT IN (SELECT word FROM word_lists WHERE list = 'stop')"""

DROP_SHORT_TOKENS_SQL = f"""WITH {TOKEN_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, token FROM trimmed WHERE length(token) >= 2"""

DROP_NOISE_SQL = f"""WITH {TOKEN_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, token FROM trimmed WHERE {_NOT_NOISE}"""

_RULE_CASES = " UNION ALL ".join(
    [f"SELECT token, '{name}' AS rule FROM distinct_tokens WHERE regexp_full_match(token, '(?s)(?:{p})')"
     for name, p in NOISE_RULES.items()]
    + [f"SELECT token, 'url_prefix' AS rule FROM distinct_tokens "
       f"WHERE starts_with(token, '{URL_PREFIXES[0]}') OR starts_with(token, '{URL_PREFIXES[1]}')"]
)

NOISE_RULE_HITS_SQL = f"""WITH {TOKEN_CTES},
distinct_tokens AS (SELECT DISTINCT token FROM trimmed)
{_RULE_CASES}"""

BUILD_CORPUS_SQL = f"WITH {CORPUS_CTES} SELECT id, tokens FROM corpus"

TERM_COUNTS_SQL = f"WITH {CORPUS_CTES} SELECT term, n FROM counts"

BUILD_VOCABULARY_SQL = f"WITH {CORPUS_CTES} SELECT term, term_id, n FROM vocabulary"

CORPUS_SIZE_SQL = f"""WITH {CORPUS_CTES}
SELECT (SELECT count(*) FROM corpus) AS n_docs, (SELECT count(*) FROM counts) AS n_terms"""

TERM_FREQUENCIES_SQL = f"""WITH {CORPUS_CTES}
SELECT id, term, count(*) AS tf FROM corpus_tokens GROUP BY id, term"""

ENCODE_TERMS_SQL = f"""WITH {CORPUS_CTES}
SELECT t.id, CAST(t.pos AS INTEGER) AS pos, v.term_id FROM corpus_tokens t JOIN vocabulary v USING (term)"""

TECHNICAL_TERM_COUNTS_SQL = f"""WITH {CORPUS_CTES}
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank
FROM counts ORDER BY n DESC, term LIMIT 20"""

LOAD_WORD_LISTS_SQL = "SELECT DISTINCT list, word FROM word_lists"
