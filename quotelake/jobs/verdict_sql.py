"""Message verdicts as DuckDB SQL: the same rules stated independently, for testing the Spark classifier.

DuckDB's JSON reader rejects NaN, which the feeds use for unknown prices; NaN tokens in
value position are turned into JSON null before parsing, which is what they decode to.
"""

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')"
_ISO_TS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _num_ok(field: str) -> str:
    return f"coalesce(json_type(txt, '$.{field}') IN {_NUMBER_TYPES}, true)"


def _int_ok(field: str) -> str:
    return (
        f"({_num_ok(field)} AND coalesce(json_type(txt, '$.{field}') = 'NULL' OR "
        f"CAST(json_extract_string(txt, '$.{field}') AS DOUBLE) = floor(CAST(json_extract_string(txt, '$.{field}') AS DOUBLE)), true))"
    )


def _str_ok(field: str) -> str:
    return f"coalesce(json_type(txt, '$.{field}') IN ('VARCHAR', 'NULL'), true)"


def _time_ok(field: str, pattern: str, cast: str) -> str:
    text = f"json_extract_string(txt, '$.{field}')"
    return (
        f"({_str_ok(field)} AND (json_type(txt, '$.{field}') IS NULL OR json_type(txt, '$.{field}') = 'NULL' OR "
        f"(regexp_full_match({text}, '{pattern}') AND try_cast({text} AS {cast}) IS NOT NULL)))"
    )


def verdict_ctes(table: str, kind: str) -> str:
    """CTEs ``{kind}_raw`` and ``{kind}_verdicts`` classifying every record of ``table``."""
    if kind == "tick":
        typed = " AND ".join(
            [_str_ok("symbol"), _num_ok("price"), _num_ok("change"), _num_ok("percent_change"), _int_ok("volume"), _int_ok("volumes"), _time_ok("timestamp", _ISO_TS, "TIMESTAMP")]
        )
        missing = "coalesce(json_extract_string(txt, '$.symbol'), '') = ''"
    else:
        typed = " AND ".join(
            [_str_ok("symbol"), _str_ok("batch_id"), *[_num_ok(f) for f in ("open", "high", "low", "close")], _int_ok("volume"),
             _time_ok("date", r"\d{4}-\d{2}-\d{2}", "DATE"), _time_ok("batch_date", r"\d{4}-\d{2}-\d{2}", "DATE"),
             _time_ok("ingestion_time2", _ISO_TS, "TIMESTAMP")]
        )
        missing = "coalesce(json_extract_string(txt, '$.symbol'), '') = '' OR json_extract_string(txt, '$.batch_date') IS NULL"
    return f"""
{kind}_text AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, key, value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
         ELSE regexp_replace(try(decode(value)), '(:\\s*)NaN(\\s*[,}}])', '\\1null\\2', 'g') END AS raw_txt
  FROM {table}
),
{kind}_raw AS (
  SELECT * EXCLUDE (raw_txt), CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt,
    raw_txt IS NOT NULL AND json_valid(raw_txt) AS readable
  FROM {kind}_text
),
{kind}_verdicts AS (
  SELECT *, CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
      WHEN NOT readable THEN 'malformed'
      WHEN json_type(txt) <> 'OBJECT' THEN 'malformed'
      WHEN NOT ({typed}) THEN 'malformed'
      WHEN {missing} THEN 'missing_field'
    END AS reason
  FROM {kind}_raw
)"""
