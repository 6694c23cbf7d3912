"""DuckDB reference SQL of the monitoring jobs, for the tests."""

from cohort_analytics.schema import ID_COLUMN, RECORD_COLUMNS

CLEAN_ZONE_BATCH_AUDIT_SQL = f"""
WITH copies AS (
  SELECT *, count(*) AS copies FROM clean_records GROUP BY ALL
), records AS (
  SELECT DISTINCT * EXCLUDE (kafka_received_at, copies) FROM copies
), ranked AS (
  SELECT source_generated_at, row_number() OVER (
    PARTITION BY {", ".join([ID_COLUMN, *RECORD_COLUMNS])} ORDER BY source_generated_at
  ) AS seen FROM records
), repeats AS (
  SELECT source_generated_at, count(*) FILTER (seen > 1) AS repeated_records FROM ranked GROUP BY 1
)
SELECT source_generated_at, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
  min(copies) > 1 AS written_twice, any_value(repeated_records) AS repeated_records,
  min(kafka_received_at) AS first_received_at, max(kafka_received_at) AS last_received_at
FROM copies JOIN repeats USING (source_generated_at) GROUP BY 1
"""
