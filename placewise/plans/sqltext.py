"""Text rules written in DuckDB SQL, used by the reference queries of the jobs.

These fragments restate the normalisation of ``placewise.functions.text`` in
another engine's dialect so a job's result can be checked independently.
"""

from __future__ import annotations

# The white-space class of ``functions.text.WHITESPACE_CLASS`` in RE2 syntax.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TOKEN = r"[\p{L}\p{M}\p{N}]+"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm_sql(x: str) -> str:
    return f"lower({strip_sql(x)})"


def tokens_sql(x: str) -> str:
    return f"regexp_extract_all({norm_sql(x)}, '{TOKEN}')"


def squeeze_sql(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+', ' ', 'g')"


DISTINCT_FEED = "(SELECT DISTINCT * FROM address_feed)"

CURRENT_FEED = """(
  SELECT * EXCLUDE (rn, version_count), version_count FROM (
    SELECT *,
      row_number() OVER (PARTITION BY record_key ORDER BY submitted_at DESC NULLS LAST,
                         ingested_at DESC, feed_seq DESC) AS rn,
      count(*) OVER (PARTITION BY record_key) AS version_count
    FROM (SELECT DISTINCT * FROM address_feed)
  ) WHERE rn = 1
)"""
