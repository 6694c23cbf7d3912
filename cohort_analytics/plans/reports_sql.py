"""Reference SQL (DuckDB dialect) for the report cleaning and the ten reports.

Each constant is a standalone query over the clean zone registered as the
view ``clean_records``. Tests run them in DuckDB and compare with the Spark
jobs in :mod:`cohort_analytics.plans.reports`. Rounding is half away from
zero on the decimal value, written as floor(|x| * 10^d + 0.5 + 1e-9).
"""

# Report input: distinct rows, report types, label-group means, fixed defaults.
REPORT_INPUT_CTE = """
WITH d AS (SELECT DISTINCT * FROM clean_records),
t AS (
  SELECT student_id, gender,
    CAST(trunc(CASE WHEN isnan(age) THEN NULL ELSE age END) AS INTEGER) AS age,
    CASE WHEN isnan(parental_education_level) THEN NULL ELSE parental_education_level END AS parental_education_level,
    CASE WHEN isnan(family_income) THEN NULL ELSE family_income END AS family_income,
    CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours,
    CASE WHEN isnan(stress_level) THEN NULL ELSE stress_level END AS stress_level,
    CASE WHEN isnan(attendance_rate) THEN NULL ELSE attendance_rate END AS attendance_rate,
    CASE WHEN isnan(math_score) THEN NULL ELSE math_score END AS math_score,
    CASE WHEN isnan(reading_score) THEN NULL ELSE reading_score END AS reading_score,
    CASE WHEN isnan(writing_score) THEN NULL ELSE writing_score END AS writing_score,
    CASE WHEN isnan(daily_study_hours) THEN NULL ELSE daily_study_hours END AS daily_study_hours,
    lower(pass_fail) AS pass_fail
  FROM d
),
m AS (
  SELECT pass_fail, avg(sleep_hours) AS mean_sleep, avg(stress_level) AS mean_stress
  FROM t WHERE pass_fail IS NOT NULL GROUP BY pass_fail
),
r AS (
  SELECT t.student_id, t.gender, t.age, t.parental_education_level,
    coalesce(t.family_income, 50000.0) AS family_income,
    coalesce(t.sleep_hours, m.mean_sleep, 7.0) AS sleep_hours,
    coalesce(t.stress_level, m.mean_stress, 5.0) AS stress_level,
    coalesce(t.attendance_rate, 0.85) AS attendance_rate,
    coalesce(t.math_score, 60.0) AS math_score,
    coalesce(t.reading_score, 60.0) AS reading_score,
    coalesce(t.writing_score, 60.0) AS writing_score,
    coalesce(t.daily_study_hours, 3.0) AS daily_study_hours,
    coalesce(t.pass_fail, 'pass') AS pass_fail
  FROM t LEFT JOIN m ON t.pass_fail = m.pass_fail
)
"""

CLEAN_FOR_REPORT_SQL = REPORT_INPUT_CTE + "SELECT * FROM r"

SCORE_PERCENTILE_SQL = REPORT_INPUT_CTE + """
, s AS (
  SELECT *, (math_score + reading_score + writing_score) / 3.0 AS mean_raw,
    greatest(math_score, reading_score, writing_score) - least(math_score, reading_score, writing_score) AS spread_raw
  FROM r
), p AS (
  SELECT *, CAST(cume_dist() OVER (ORDER BY mean_raw DESC) AS DECIMAL(6,4)) AS percentile,
    sign(mean_raw) * floor(abs(mean_raw) * 100 + 0.5 + 1e-9) / 100 AS mean_score,
    sign(spread_raw) * floor(abs(spread_raw) * 100 + 0.5 + 1e-9) / 100 AS score_spread
  FROM s
)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, score_spread ASC, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  upper(gender) AS gender, age, mean_score, score_spread,
  sign(attendance_rate) * floor(abs(attendance_rate) * 100 + 0.5 + 1e-9) / 100 AS attendance_rate, percentile
FROM p ORDER BY mean_score DESC, score_spread ASC, student_id ASC NULLS FIRST LIMIT 15
"""

INCOME_QUARTILE_STATS_SQL = REPORT_INPUT_CTE + """
, p AS (SELECT *, percent_rank() OVER (ORDER BY family_income DESC) AS pr FROM r)
, q AS (SELECT *, CASE WHEN pr <= 0.25 THEN 1 WHEN pr <= 0.5 THEN 2 WHEN pr <= 0.75 THEN 3 ELSE 4 END AS tier FROM p)
SELECT CAST(tier AS INTEGER) AS tier, count(*) AS student_count,
  round(avg(math_score), 2) AS mean_math, round(avg(stress_level), 2) AS mean_stress,
  round(stddev_samp(math_score), 2) AS std_math
FROM q GROUP BY tier
"""

TOP_MATH_PER_GROUP_SQL = REPORT_INPUT_CTE + """
, k AS (
  SELECT *, dense_rank() OVER (PARTITION BY pass_fail, gender
    ORDER BY math_score DESC, daily_study_hours ASC, attendance_rate DESC) AS group_rank
  FROM r
)
SELECT CASE WHEN pass_fail LIKE '1%' OR pass_fail = 'pass' OR pass_fail = '0' THEN 'Pass' ELSE 'Fail' END AS outcome,
  array_to_string(list_transform(string_split(gender, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS gender,
  age, math_score, daily_study_hours, CAST(group_rank AS INTEGER) AS group_rank
FROM k WHERE group_rank <= 3
"""

BEST_EFFICIENCY_PER_AGE_SQL = REPORT_INPUT_CTE + """
, e AS (
  SELECT *, math_score / nullif(daily_study_hours, 0) AS ratio FROM r
), k AS (
  SELECT *, row_number() OVER (PARTITION BY age
    ORDER BY ratio DESC NULLS LAST, attendance_rate DESC NULLS LAST, student_id ASC NULLS FIRST) AS rn
  FROM e
)
SELECT age, gender, math_score, daily_study_hours,
  sign(ratio) * floor(abs(ratio) * 100 + 0.5 + 1e-9) / 100 AS efficiency
FROM k WHERE rn = 1
"""

READING_MOVING_AVERAGE_SQL = REPORT_INPUT_CTE + """
, a AS (
  SELECT age, daily_study_hours, reading_score, student_id,
    avg(reading_score) OVER (PARTITION BY age ORDER BY daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST
      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma
  FROM r
)
SELECT CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST, daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  age, daily_study_hours, reading_score, sign(ma) * floor(abs(ma) * 100 + 0.5 + 1e-9) / 100 AS moving_avg
FROM a ORDER BY age ASC NULLS FIRST, daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST LIMIT 15
"""

READING_VS_GROUP_MEANS_SQL = REPORT_INPUT_CTE + """
, g AS (
  SELECT *, avg(reading_score) OVER (PARTITION BY parental_education_level) AS edu_mean_raw,
    avg(reading_score) OVER (PARTITION BY gender) AS gender_mean_raw
  FROM r
), h AS (
  SELECT *, reading_score - edu_mean_raw AS edu_gap_raw, reading_score - gender_mean_raw AS gender_gap_raw,
    sign(reading_score - edu_mean_raw) * floor(abs(reading_score - edu_mean_raw) * 100 + 0.5 + 1e-9) / 100 AS edu_gap
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY edu_gap DESC NULLS LAST, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  coalesce(CAST(parental_education_level AS VARCHAR), 'Unknown') AS parental_education, gender, reading_score,
  sign(edu_mean_raw) * floor(abs(edu_mean_raw) * 100 + 0.5 + 1e-9) / 100 AS edu_mean,
  sign(gender_mean_raw) * floor(abs(gender_mean_raw) * 100 + 0.5 + 1e-9) / 100 AS gender_mean,
  edu_gap,
  sign(gender_gap_raw) * floor(abs(gender_gap_raw) * 100 + 0.5 + 1e-9) / 100 AS gender_gap
FROM h ORDER BY edu_gap DESC NULLS LAST, student_id ASC NULLS FIRST LIMIT 15
"""

SLEEP_ZSCORE_SQL = REPORT_INPUT_CTE + """
, g AS (
  SELECT *, avg(sleep_hours) OVER (PARTITION BY age) AS m, stddev_samp(sleep_hours) OVER (PARTITION BY age) AS s FROM r
), z AS (
  SELECT *, (sleep_hours - m) / CASE WHEN s IS NULL OR s = 0 THEN 1 ELSE s END AS z FROM g
)
SELECT CAST(row_number() OVER (ORDER BY abs(z) DESC NULLS LAST, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  age, sleep_hours, sign(m) * floor(abs(m) * 100 + 0.5 + 1e-9) / 100 AS age_mean,
  sign(s) * floor(abs(s) * 10000 + 0.5 + 1e-9) / 10000 AS age_std,
  sign(z) * floor(abs(z) * 100 + 0.5 + 1e-9) / 100 AS z
FROM z ORDER BY abs(z) DESC NULLS LAST, student_id ASC NULLS FIRST LIMIT 15
"""

WRITING_EXTREMES_BY_STRESS_SQL = REPORT_INPUT_CTE + """
, g AS (
  SELECT *, max(writing_score) OVER (PARTITION BY stress_level) AS group_max,
    min(writing_score) OVER (PARTITION BY stress_level) AS group_min
  FROM r
)
SELECT CAST(row_number() OVER (ORDER BY stress_level DESC NULLS LAST, writing_score DESC NULLS LAST, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  stress_level, writing_score, group_max, group_min
FROM g ORDER BY stress_level DESC NULLS LAST, writing_score DESC NULLS LAST, student_id ASC NULLS FIRST LIMIT 15
"""

MATH_NEIGHBORS_SQL = REPORT_INPUT_CTE + """
, n AS (
  SELECT age, daily_study_hours, math_score, student_id,
    coalesce(lag(math_score) OVER w, math_score) AS prev_math,
    coalesce(lead(math_score) OVER w, math_score) AS next_math
  FROM r WHERE age IN (17, 18)
  WINDOW w AS (PARTITION BY age ORDER BY daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST)
)
SELECT CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST, daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  age, daily_study_hours, math_score, prev_math, next_math,
  sign(math_score - prev_math) * floor(abs(math_score - prev_math) * 100 + 0.5 + 1e-9) / 100 AS change
FROM n ORDER BY age ASC NULLS FIRST, daily_study_hours ASC NULLS FIRST, student_id ASC NULLS FIRST LIMIT 15
"""

PRESSURE_INDEX_RANK_SQL = REPORT_INPUT_CTE + """
, p AS (
  SELECT *, floor(sqrt(stress_level * stress_level + sleep_hours * sleep_hours) * 100 + 0.5 + 1e-9) / 100 AS pressure_index
  FROM r
), k AS (
  SELECT *, rank() OVER (PARTITION BY age ORDER BY pressure_index DESC NULLS LAST, math_score ASC NULLS FIRST) AS pressure_rank
  FROM p
)
SELECT CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST, pressure_rank ASC, student_id ASC NULLS FIRST) AS INTEGER) AS row_rank,
  age, math_score, pressure_index, CAST(pressure_rank AS INTEGER) AS pressure_rank
FROM k ORDER BY age ASC NULLS FIRST, pressure_rank ASC, student_id ASC NULLS FIRST LIMIT 15
"""

REPORT_SQL = {
}
