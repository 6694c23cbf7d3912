"""Reference SQL (DuckDB dialect) for scans, message decoding and clean-zone jobs.

Each constant is a standalone query over the tables registered as views
under their names. Tests compare them with :mod:`cohort_analytics.plans.zone`
and the consumer's per-batch metrics.
"""

DOUBLES = [
    "age", "parental_education_level", "family_income", "daily_study_hours", "attendance_rate", "sleep_hours",
    "stress_level", "motivation_score", "internet_quality", "math_score", "reading_score", "writing_score",
]
RECORD = ["gender", *DOUBLES[:8], "private_tutoring", *DOUBLES[8:], "pass_fail"]
LEGACY_DOUBLES = [c for c in DOUBLES if c != "internet_quality"]


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _raw_select(table: str, label: str, has_internet: bool) -> str:
    cols = []
    for c in RECORD:
        if c == "pass_fail":
            cols.append(f"{label} AS pass_fail")
        elif c == "internet_quality" and not has_internet:
            cols.append("CAST(NULL AS DOUBLE) AS internet_quality")
        elif c in DOUBLES:
            cols.append(_nn(c))
        else:
            cols.append(c)
    return f"SELECT '{table}' AS source_table, student_id, {', '.join(cols)} FROM {table}"


RAW_ZONE_SCAN_SQL = (
    _raw_select("student_raw", "pass_fail", True)
    + "\nUNION ALL\n"
    + _raw_select("student_raw_legacy", "final_result", False)
)

# Message decoding: a field keeps its value only when its JSON type fits.
_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_MESSAGES_CTE = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS t FROM student_messages),
v0 AS (SELECT *, coalesce(json_valid(t), false) AS valid FROM m),
v1 AS (SELECT *, CASE WHEN valid THEN t ELSE '{}' END AS safe FROM v0),
o AS (
  SELECT *, valid AND json_type(CAST(safe AS JSON)) = 'OBJECT' AS ok,
    CASE WHEN valid AND json_type(CAST(safe AS JSON)) = 'OBJECT' THEN safe ELSE '{}' END AS j
  FROM v1
)
"""


def _field(c: str) -> str:
    path = f"'$.\"{c}\"'"
    if c in DOUBLES:
        return (f"CASE WHEN ok AND json_type(j, {path}) IN {_NUMBER_TYPES} "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS {c}")
    if c == "private_tutoring":
        return (f"CASE WHEN ok AND json_type(j, {path}) = 'BOOLEAN' "
                f"THEN CAST(json_extract(j, {path}) AS BOOLEAN) END AS {c}")
    return (f"CASE WHEN ok AND json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN ok AND json_type(j, {path}) NOT IN ('NULL') THEN CAST(json_extract(j, {path}) AS VARCHAR) END AS {c}")


_ID = ("CASE WHEN ok AND json_type(j, '$.\"student_id\"') IN ('BIGINT', 'UBIGINT') "
       "THEN TRY_CAST(json_extract(j, '$.\"student_id\"') AS BIGINT) END AS student_id")

DECODE_MESSAGES_SQL = _MESSAGES_CTE + f"""
SELECT topic, "partition", "offset", "timestamp" AS kafka_received_at, {_ID},
  {', '.join(_field(c) for c in RECORD)}
FROM o
"""


def _bad(c: str) -> str:
    path = f"'$.\"{c}\"'"
    if c == "student_id":
        return (f"(json_type(j, {path}) NOT IN ('NULL') AND (json_type(j, {path}) NOT IN ('BIGINT', 'UBIGINT') "
                f"OR TRY_CAST(json_extract(j, {path}) AS BIGINT) IS NULL))")
    if c == "private_tutoring":
        return f"(json_type(j, {path}) NOT IN ('NULL', 'BOOLEAN'))"
    return f"(json_type(j, {path}) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))"


QUARANTINE_BAD_MESSAGES_SQL = _MESSAGES_CTE + f"""
, v AS (
  SELECT *, CASE WHEN NOT ok THEN 'not_object'
    WHEN coalesce({' OR '.join(_bad(c) for c in ['student_id', *DOUBLES, 'private_tutoring'])}, false)
    THEN 'bad_field' END AS reason
  FROM o
)
SELECT topic, "partition", "offset", "timestamp", reason, t AS value_text FROM v WHERE reason IS NOT NULL
"""

# Per-batch consumer metrics with the whole table as batch 0: dedup, rescale, clamp.
STREAM_BATCH_SUMMARY_SQL = _MESSAGES_CTE + f"""
, dec AS (SELECT DISTINCT {_ID}, {', '.join(_field(c) for c in RECORD)} FROM o)
, cl AS (
  SELECT CASE WHEN math_score < 0 THEN 0 WHEN math_score > 100 THEN 100 ELSE math_score END AS math,
    CASE WHEN reading_score < 0 THEN 0 WHEN reading_score > 100 THEN 100 ELSE reading_score END AS reading,
    CASE WHEN writing_score < 0 THEN 0 WHEN writing_score > 100 THEN 100 ELSE writing_score END AS writing
  FROM dec
)
SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS cleaned_rows,
  count(math) AS math_count, avg(math) AS math_mean, stddev_samp(math) AS math_std, min(math) AS math_min, max(math) AS math_max,
  count(reading) AS reading_count, avg(reading) AS reading_mean, stddev_samp(reading) AS reading_std,
  min(reading) AS reading_min, max(reading) AS reading_max,
  count(writing) AS writing_count, avg(writing) AS writing_mean, stddev_samp(writing) AS writing_std,
  min(writing) AS writing_min, max(writing) AS writing_max
FROM cl
"""

_BUSINESS = [
    "age", "parental_education_level", "gender", "family_income", "daily_study_hours", "attendance_rate",
    "sleep_hours", "stress_level", "motivation_score", "private_tutoring", "internet_quality", "math_score",
    "reading_score", "writing_score", "pass_fail", "student_id",
]

CLEAN_ZONE_DEDUP_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(_BUSINESS)}
    ORDER BY kafka_received_at, source_generated_at) AS rn
  FROM clean_records
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

# Outcome label rule on trimmed, lower-cased text.
LABEL_RULE = r"""CASE
    WHEN lower(trim(pass_fail)) IN ('pass','passed','1','true','yes','y') THEN 'Pass'
    WHEN lower(trim(pass_fail)) IN ('fail','failed','0','false','no','n') THEN 'Fail'
    WHEN regexp_full_match(lower(trim(pass_fail)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      THEN CASE WHEN CAST(lower(trim(pass_fail)) AS DOUBLE) >= 50 THEN 'Pass' ELSE 'Fail' END
  END"""

LABEL_COUNTS_SQL = f"""
SELECT 'raw' AS kind, pass_fail AS label, count(*) AS n FROM clean_records GROUP BY pass_fail
UNION ALL
SELECT 'normalised', {LABEL_RULE}, count(*) FROM clean_records GROUP BY 2
"""

LABEL_INDEX_SQL = f"""
WITH z AS (SELECT *, {LABEL_RULE} AS pass_fail_label FROM clean_records),
d AS (SELECT DISTINCT {', '.join(_BUSINESS)}, pass_fail_label FROM z WHERE pass_fail_label IN ('Pass', 'Fail')),
c AS (SELECT pass_fail_label, count(*) AS n FROM d GROUP BY 1)
SELECT pass_fail_label, n, CAST(row_number() OVER (ORDER BY n DESC, pass_fail_label ASC) - 1 AS DOUBLE) AS label_index
FROM c
"""

SCORE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, max({c}) AS max FROM clean_records"
    for c in ["math_score", "reading_score", "writing_score"]
)

_RANGES = {"attendance_rate": (0, 1), "sleep_hours": (0, 24), "math_score": (0, 100), "reading_score": (0, 100),
           "writing_score": (0, 100)}
_TABLE_COLUMNS = {
    "student_raw": ["student_id", *RECORD],
    "student_raw_legacy": ["student_id", "final_result", "gender", *LEGACY_DOUBLES[:8], "private_tutoring",
                           *LEGACY_DOUBLES[8:], "source_generated_at"],
    "new_cohort": ["student_id", *RECORD],
}


def _quality(table: str, c: str) -> str:
    dbl = c in DOUBLES
    nan = f"count(CASE WHEN isnan({c}) THEN 1 END)" if dbl else "0"
    if c in _RANGES:
        lo, hi = _RANGES[c]
        valid = f"{c} IS NOT NULL AND NOT isnan({c})"
        below = f"count(CASE WHEN {valid} AND {c} < {lo} THEN 1 END)"
        above = f"count(CASE WHEN {valid} AND {c} > {hi} THEN 1 END)"
    else:
        below = above = "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS null_count, {nan} AS nan_count, {below} AS below_range, "
            f"{above} AS above_range FROM {table}")


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _quality(t, c) for t, cols in _TABLE_COLUMNS.items() for c in cols
)

ZONE_SQL = {
    "raw_zone_scan": RAW_ZONE_SCAN_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "stream_batch_summary": STREAM_BATCH_SUMMARY_SQL,
    "clean_zone_dedup": CLEAN_ZONE_DEDUP_SQL,
    "label_counts": LABEL_COUNTS_SQL,
    "label_index": LABEL_INDEX_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
}
