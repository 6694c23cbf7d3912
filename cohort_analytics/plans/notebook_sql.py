"""Reference SQL (DuckDB dialect) for the exploratory analyses of the raw export.

Each constant is a standalone query over ``student_raw`` registered as a
view. Tests compare them with :mod:`cohort_analytics.plans.notebook`.
DuckDB's ``median`` and ``quantile_cont`` interpolate, like the Spark jobs.
Rounding is half away from zero: floor(|x| * 10^d + 0.5 + 1e-9) / 10^d.
"""


def _r(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5 + 1e-9) / {scale})"


DOUBLES = [
    "age", "parental_education_level", "family_income", "daily_study_hours", "attendance_rate", "sleep_hours",
    "stress_level", "motivation_score", "internet_quality", "math_score", "reading_score", "writing_score",
]
RECORD = ["gender", *DOUBLES[:8], "private_tutoring", *DOUBLES[8:], "pass_fail"]


def _nan_free(table: str) -> str:
    cols = ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLES else c for c in RECORD
    )
    return f"SELECT student_id, {cols} FROM {table}"


# Label-free imputation with interpolated medians, then the analysis columns.
ANALYSIS_CTE = f"""
WITH rw AS ({_nan_free('student_raw')}),
mi AS (SELECT parental_education_level AS k, median(family_income) AS v FROM rw
       WHERE parental_education_level IS NOT NULL AND family_income IS NOT NULL GROUP BY 1),
ms AS (SELECT age AS k, median(sleep_hours) AS v FROM rw WHERE age IS NOT NULL AND sleep_hours IS NOT NULL GROUP BY 1),
bt AS (SELECT *, CASE WHEN motivation_score < 0 THEN NULL WHEN motivation_score <= 25 THEN 0
                      WHEN motivation_score <= 50 THEN 1 WHEN motivation_score <= 75 THEN 2
                      WHEN motivation_score <= 100 THEN 3 END AS mband FROM rw),
mt AS (SELECT mband AS k, median(stress_level) AS v FROM bt WHERE mband IS NOT NULL AND stress_level IS NOT NULL GROUP BY 1),
g AS (
  SELECT bt.* EXCLUDE (family_income, sleep_hours, stress_level, mband),
    coalesce(bt.family_income, mi.v) AS family_income,
    coalesce(bt.sleep_hours, ms.v) AS sleep_hours,
    coalesce(bt.stress_level, mt.v) AS stress_level
  FROM bt LEFT JOIN mi ON bt.parental_education_level = mi.k
          LEFT JOIN ms ON bt.age = ms.k
          LEFT JOIN mt ON bt.mband = mt.k
),
imp AS (
  SELECT student_id, gender, age, parental_education_level,
    coalesce(family_income, (SELECT median(family_income) FROM g)) AS family_income,
    daily_study_hours, attendance_rate,
    coalesce(sleep_hours, (SELECT median(sleep_hours) FROM g)) AS sleep_hours,
    coalesce(stress_level, (SELECT median(stress_level) FROM g)) AS stress_level,
    motivation_score, private_tutoring, internet_quality, math_score, reading_score, writing_score, pass_fail
  FROM g
),
af AS (
  SELECT *,
    CASE WHEN pass_fail = 'Pass' THEN 1.0 WHEN pass_fail = 'Fail' THEN 0.0 END AS target_encoded,
    (coalesce(math_score, 0) + coalesce(reading_score, 0) + coalesce(writing_score, 0))
      / nullif(CAST(math_score IS NOT NULL AS INT) + CAST(reading_score IS NOT NULL AS INT)
               + CAST(writing_score IS NOT NULL AS INT), 0) AS avg_score,
    CASE WHEN family_income > -1 THEN ln(1 + family_income) END AS log_family_income
  FROM imp
)
"""

IMPUTE_EXACT_MEDIAN_SQL = ANALYSIS_CTE + "SELECT * FROM imp"
ANALYSIS_FRAME_SQL = ANALYSIS_CTE + "SELECT * FROM af"


def _band_table(value: str, bands: list[tuple[int, str, str]], measures: str, extra_cte: str = "") -> str:
    values = ", ".join(f"({i}, '{label}')" for i, label, _ in bands)
    cases = " ".join(f"WHEN {cond} THEN {i}" for i, _, cond in bands)
    return ANALYSIS_CTE + f"""
, bl(band_index, band) AS (VALUES {values})
, bd AS (SELECT *, CASE {cases} END AS band_index FROM af WHERE {value} IS NOT NULL)
{extra_cte}
, ag AS (SELECT band_index, count(*) AS n, {measures} FROM bd WHERE band_index IS NOT NULL GROUP BY band_index)
SELECT CAST(bl.band_index AS INTEGER) AS band_index, bl.band, coalesce(ag.n, 0) AS n, ag.* EXCLUDE (band_index, n)
FROM bl LEFT JOIN ag ON bl.band_index = ag.band_index
"""


STUDY_HOURS_BANDS_SQL = _band_table(
    "daily_study_hours",
    [
        (0, "<=3h", "daily_study_hours >= 0 AND daily_study_hours <= 3"),
        (1, "3-3.5h", "daily_study_hours > 3 AND daily_study_hours <= 3.5"),
        (2, "3.5-4h", "daily_study_hours > 3.5 AND daily_study_hours <= 4"),
        (3, "4-4.5h", "daily_study_hours > 4 AND daily_study_hours <= 4.5"),
        (4, "4.5-5h", "daily_study_hours > 4.5 AND daily_study_hours <= 5"),
        (5, "5-6h", "daily_study_hours > 5 AND daily_study_hours <= 6"),
        (6, ">6h", "daily_study_hours > 6"),
    ],
    f"{_r('100 * avg(target_encoded)', 2)} AS pass_rate_pct, {_r('avg(avg_score)', 2)} AS avg_score, "
    "median(daily_study_hours) AS median_study_hours",
)

SLEEP_BANDS_SQL = _band_table(
    "sleep_hours",
    [
        (0, "<=5h", "sleep_hours >= 0 AND sleep_hours <= 5"),
        (1, "5-6h", "sleep_hours > 5 AND sleep_hours <= 6"),
        (2, "6-7h", "sleep_hours > 6 AND sleep_hours <= 7"),
        (3, "7-8h", "sleep_hours > 7 AND sleep_hours <= 8"),
        (4, "8-9h", "sleep_hours > 8 AND sleep_hours <= 9"),
        (5, "9-10h", "sleep_hours > 9 AND sleep_hours <= 10"),
        (6, "10-12h", "sleep_hours > 10 AND sleep_hours <= 12"),
    ],
    f"{_r('avg(stress_level)', 2)} AS stress_mean, {_r('median(stress_level)', 2)} AS stress_median, "
    f"{_r('avg(avg_score)', 2)} AS avg_score, {_r('100 * avg(target_encoded)', 2)} AS pass_rate_pct",
)

MOTIVATION_BANDS_SQL = _band_table(
    "motivation_score",
    [
        (0, "0-20", "motivation_score >= 0 AND motivation_score <= 20"),
        (1, "21-40", "motivation_score > 20 AND motivation_score <= 40"),
        (2, "41-60", "motivation_score > 40 AND motivation_score <= 60"),
        (3, "61-80", "motivation_score > 60 AND motivation_score <= 80"),
        (4, "81-100", "motivation_score > 80 AND motivation_score <= 100"),
    ],
    f"{_r('100 * avg(target_encoded)', 2)} AS pass_rate_pct, {_r('avg(avg_score)', 2)} AS avg_score, "
    f"{_r('avg(daily_study_hours)', 2)} AS daily_study_hours, {_r('avg(stress_level)', 2)} AS stress_level",
)

ATTENDANCE_QUINTILES_SQL = ANALYSIS_CTE + f"""
, e AS (
  SELECT list_sort(list_distinct(quantile_cont(attendance_rate, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM af WHERE attendance_rate IS NOT NULL
)
, bl AS (
  SELECT i AS band_index, edges[i + 1] AS lower_edge, edges[least(i + 2, len(edges))] AS upper_edge
  FROM e, range(0, greatest(len(edges) - 1, 1)) t(i)
)
, bd AS (
  SELECT af.*, len(list_filter(edges[2:len(edges) - 1], lambda x: x < attendance_rate)) AS band_index
  FROM af, e WHERE attendance_rate IS NOT NULL
)
, ag AS (
  SELECT band_index, count(*) AS n,
    {_r('min(attendance_rate)', 3)} AS min_attendance, {_r('max(attendance_rate)', 3)} AS max_attendance,
    {_r('100 * avg(target_encoded)', 2)} AS pass_rate_pct, {_r('avg(avg_score)', 3)} AS avg_score,
    {_r('avg(math_score)', 3)} AS math_score, {_r('avg(reading_score)', 3)} AS reading_score,
    {_r('avg(writing_score)', 3)} AS writing_score
  FROM bd GROUP BY band_index
)
SELECT CAST(bl.band_index AS INTEGER) AS band_index, lower_edge, upper_edge, coalesce(ag.n, 0) AS n,
  ag.* EXCLUDE (band_index, n)
FROM bl LEFT JOIN ag ON bl.band_index = ag.band_index
"""

TUTORING_COMPARISON_SQL = ANALYSIS_CTE + f"""
, gl(group_index, tutoring_group) AS (VALUES (0, 'untutored'), (1, 'tutored'))
, ag AS (
  SELECT CASE WHEN private_tutoring THEN 'tutored' ELSE 'untutored' END AS tutoring_group, count(*) AS n,
    {_r('100 * avg(target_encoded)', 2)} AS pass_rate_pct, {_r('avg(avg_score)', 2)} AS avg_score,
    {_r('avg(math_score)', 2)} AS math_score, {_r('avg(reading_score)', 2)} AS reading_score,
    {_r('avg(writing_score)', 2)} AS writing_score, {_r('avg(motivation_score)', 2)} AS motivation_score,
    {_r('avg(daily_study_hours)', 2)} AS daily_study_hours
  FROM af WHERE private_tutoring IS NOT NULL GROUP BY 1
)
SELECT CAST(gl.group_index AS INTEGER) AS group_index, gl.tutoring_group, coalesce(ag.n, 0) AS n,
  ag.* EXCLUDE (tutoring_group, n)
FROM gl LEFT JOIN ag ON gl.tutoring_group = ag.tutoring_group
"""

TUTORING_SCORE_LONG_SQL = TUTORING_COMPARISON_SQL.replace(
    "SELECT CAST(gl.group_index AS INTEGER) AS group_index, gl.tutoring_group, coalesce(ag.n, 0) AS n,\n"
    "  ag.* EXCLUDE (tutoring_group, n)\nFROM gl LEFT JOIN ag ON gl.tutoring_group = ag.tutoring_group\n",
    """, wide AS (SELECT gl.tutoring_group, ag.math_score, ag.reading_score, ag.writing_score, ag.avg_score
  FROM gl LEFT JOIN ag ON gl.tutoring_group = ag.tutoring_group)
SELECT tutoring_group, 'math_score' AS score_type, math_score AS score_mean FROM wide
UNION ALL SELECT tutoring_group, 'reading_score', reading_score FROM wide
UNION ALL SELECT tutoring_group, 'writing_score', writing_score FROM wide
UNION ALL SELECT tutoring_group, 'avg_score', avg_score FROM wide
""",
)

TUTORING_OUTCOME_CROSSTAB_SQL = ANALYSIS_CTE + f"""
, rows_ AS (
  SELECT CASE WHEN private_tutoring THEN 'tutored' ELSE 'untutored' END AS tutoring_group, pass_fail
  FROM af WHERE private_tutoring IS NOT NULL AND pass_fail IS NOT NULL
)
, groups_ AS (SELECT tutoring_group, count(*) AS size FROM rows_ GROUP BY 1)
, labels_ AS (SELECT DISTINCT pass_fail FROM rows_)
, pairs AS (SELECT tutoring_group, pass_fail, count(*) AS c FROM rows_ GROUP BY 1, 2)
SELECT g.tutoring_group, l.pass_fail, {_r('100.0 * coalesce(p.c, 0) / g.size', 2)} AS pct
FROM groups_ g CROSS JOIN labels_ l
LEFT JOIN pairs p ON p.tutoring_group = g.tutoring_group AND p.pass_fail = l.pass_fail
"""

INCOME_LOG_TRANSFORM_SQL = """
SELECT student_id, family_income,
  CASE WHEN NOT isnan(family_income) AND family_income > -1 THEN ln(1 + family_income) END AS log_family_income
FROM student_raw
"""

CORRELATION_COLUMNS = [
    "daily_study_hours", "attendance_rate", "sleep_hours", "stress_level", "motivation_score",
    "parental_education_level", "family_income", "internet_quality", "math_score", "reading_score",
    "writing_score", "avg_score", "target_encoded",
]

_CORR = "CASE WHEN regr_count(b.v, a.v) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(b.v, a.v) END"

CORRELATION_MATRIX_SQL = ANALYSIS_CTE + f"""
, keyed AS (SELECT row_number() OVER () AS rid, {', '.join(CORRELATION_COLUMNS)} FROM af)
, lv AS (UNPIVOT keyed ON {', '.join(CORRELATION_COLUMNS)} INTO NAME col VALUE v)
, names AS (SELECT unnest([{', '.join(repr(c) for c in CORRELATION_COLUMNS)}]) AS col)
, pairs AS (SELECT x.col AS x, y.col AS y FROM names x CROSS JOIN names y)
, r AS (
  SELECT a.col AS x, b.col AS y, {_CORR} AS r
  FROM lv a JOIN lv b ON a.rid = b.rid GROUP BY a.col, b.col
)
SELECT pairs.x, pairs.y, {_r('r.r', 3)} AS r FROM pairs LEFT JOIN r ON pairs.x = r.x AND pairs.y = r.y
"""

_TARGET_FEATURES = DOUBLES + ["private_tutoring", "avg_score"]

_TARGET_CTE = ANALYSIS_CTE + f"""
, keyed AS (
  SELECT row_number() OVER () AS rid, target_encoded,
    {', '.join(c if c != 'private_tutoring' else 'CAST(private_tutoring AS DOUBLE) AS private_tutoring' for c in _TARGET_FEATURES)}
  FROM af
)
, lv AS (UNPIVOT keyed ON {', '.join(_TARGET_FEATURES)} INTO NAME feature VALUE v)
, plain AS (
  SELECT feature, CASE WHEN regr_count(target_encoded, v) >= 2 AND var_pop(v) > 0 AND var_pop(target_encoded) > 0
                       THEN corr(target_encoded, v) END AS r
  FROM lv WHERE target_encoded IS NOT NULL GROUP BY feature
)
, genders AS (SELECT DISTINCT gender FROM af)
, dummies AS (
  SELECT CASE WHEN g.gender IS NULL THEN 'gender_missing' ELSE 'gender_' || g.gender END AS feature,
    CASE WHEN var_pop(CASE WHEN af.gender IS NOT DISTINCT FROM g.gender THEN 1.0 ELSE 0.0 END) > 0
          AND var_pop(af.target_encoded) > 0
         THEN corr(af.target_encoded, CASE WHEN af.gender IS NOT DISTINCT FROM g.gender THEN 1.0 ELSE 0.0 END) END AS r
  FROM genders g CROSS JOIN af WHERE af.target_encoded IS NOT NULL GROUP BY g.gender
)
, allr AS (SELECT * FROM plain UNION ALL SELECT * FROM dummies)
"""


def _ranked(where: str) -> str:
    return _TARGET_CTE + f"""
SELECT feature, {_r('r', 3)} AS r, {_r('abs(r)', 3)} AS abs_r,
  CASE WHEN r >= 0 THEN 'positive' ELSE 'negative' END AS sign,
  CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC, feature ASC) AS INTEGER) AS r_rank
FROM allr WHERE r IS NOT NULL AND NOT isnan(r) {where}
"""


TARGET_CORRELATION_SQL = _ranked("")
EARLY_WARNING_CORRELATION_SQL = _ranked(
    "AND feature NOT IN ('math_score', 'reading_score', 'writing_score', 'avg_score')"
)


def _box(long_cte: str, by: str, select: str) -> str:
    return long_cte + f"""
, q AS (
  SELECT {by}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM lv GROUP BY {by}
)
, f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
, w AS (
  SELECT {', '.join('lv.' + b.strip() for b in by.split(','))},
    min(CASE WHEN value >= low_fence THEN value END) AS lower_whisker,
    max(CASE WHEN value <= high_fence THEN value END) AS upper_whisker,
    count(CASE WHEN value < low_fence OR value > high_fence THEN 1 END) AS outliers
  FROM lv JOIN f USING ({by}) GROUP BY {', '.join('lv.' + b.strip() for b in by.split(','))}
)
SELECT {select} FROM f JOIN w USING ({by})
"""


_RAW_LONG = f"""
WITH rw AS ({_nan_free('student_raw')}),
lv AS (SELECT student_id, column_name, value FROM (UNPIVOT rw ON {', '.join(DOUBLES)} INTO NAME column_name VALUE value)
       WHERE value IS NOT NULL)
"""

BOX_STATS_SQL = _box(
    _RAW_LONG, "column_name",
    "column_name, n, q1, median, q3, iqr, low_fence, high_fence, lower_whisker, upper_whisker, outliers",
)

OUTLIER_ROWS_SQL = _RAW_LONG + """
, q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM lv GROUP BY 1)
, f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT student_id, column_name, value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
FROM lv JOIN f USING (column_name) WHERE value < lo OR value > hi
"""

_BOX_MEASURES = [
    "motivation_score", "daily_study_hours", "attendance_rate", "sleep_hours", "stress_level",
    "parental_education_level", "log_family_income", "internet_quality",
]

BOX_STATS_BY_GROUP_SQL = _box(
    ANALYSIS_CTE + f"""
, lv AS (SELECT pass_fail, measure, value FROM
   (UNPIVOT (SELECT pass_fail, {', '.join(_BOX_MEASURES)} FROM af WHERE pass_fail IS NOT NULL)
    ON {', '.join(_BOX_MEASURES)} INTO NAME measure VALUE value) WHERE value IS NOT NULL)
""",
    "pass_fail, measure",
    "pass_fail, measure, n, q1, median, q3, lower_whisker, upper_whisker",
)

STUDY_HOURS_HISTOGRAM_SQL = ANALYSIS_CTE + """
, rows_ AS (SELECT pass_fail, daily_study_hours AS v FROM af WHERE pass_fail IS NOT NULL AND daily_study_hours IS NOT NULL)
, span AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 35 AS width FROM rows_)
, sizes AS (SELECT pass_fail, count(*) AS size FROM rows_ GROUP BY 1)
, counts AS (
  SELECT pass_fail, CAST(least(floor((v - lo) / width), 34) AS INTEGER) AS bin_index, count(*) AS c
  FROM rows_, span GROUP BY 1, 2
)
, grid AS (SELECT pass_fail, size, CAST(i AS INTEGER) AS bin_index FROM sizes, range(0, 35) t(i))
SELECT grid.pass_fail, grid.bin_index, lo + grid.bin_index * width AS bin_lower,
  CASE WHEN grid.bin_index = 34 THEN hi ELSE lo + (grid.bin_index + 1) * width END AS bin_upper,
  coalesce(c, 0) AS count, coalesce(c, 0) / (size * width) AS density
FROM grid CROSS JOIN span LEFT JOIN counts ON counts.pass_fail = grid.pass_fail AND counts.bin_index = grid.bin_index
"""

SCORE_HISTOGRAM_BY_LABEL_SQL = f"""
WITH rw AS ({_nan_free('student_raw')}),
long_ AS (
  SELECT pass_fail, 'math_score' AS score_type, CAST(math_score AS DOUBLE) AS score FROM rw
  UNION ALL SELECT pass_fail, 'reading_score', CAST(reading_score AS DOUBLE) FROM rw
  UNION ALL SELECT pass_fail, 'writing_score', CAST(writing_score AS DOUBLE) FROM rw
)
SELECT pass_fail, score_type, score, count(*) AS count
FROM long_ WHERE pass_fail IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2, 3
"""

STUDY_HOURS_DENSITY_SQL = ANALYSIS_CTE + """
, rows_ AS (SELECT pass_fail, daily_study_hours AS v FROM af WHERE pass_fail IS NOT NULL AND daily_study_hours IS NOT NULL)
, st AS (
  SELECT pass_fail, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM rows_ GROUP BY 1
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
)
, grid AS (SELECT st.*, s * pow(n, -0.2) AS h, CAST(i AS INTEGER) AS grid_index, lo + i * (hi - lo) / 199 AS x
           FROM st, range(0, 200) t(i))
SELECT grid.pass_fail, grid_index, x,
  sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / sqrt(2 * pi()) / (n * h) AS density
FROM grid JOIN rows_ ON rows_.pass_fail = grid.pass_fail
GROUP BY grid.pass_fail, grid_index, x, n, h
"""

TREND_LINES_SQL = ANALYSIS_CTE + " " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_column, regr_count(avg_score, {x}) AS n,
  CASE WHEN regr_count(avg_score, {x}) >= 2 AND regr_sxx(avg_score, {x}) > 0 THEN regr_slope(avg_score, {x}) END AS slope,
  CASE WHEN regr_count(avg_score, {x}) >= 2 AND regr_sxx(avg_score, {x}) > 0 THEN regr_intercept(avg_score, {x}) END AS intercept
FROM af"""
    for x in ["attendance_rate", "stress_level", "motivation_score"]
)

_RAW_TYPES = {"student_id": "bigint", "gender": "string", "private_tutoring": "boolean", "pass_fail": "string"}
_RAW_COLUMNS = ["student_id", *RECORD]

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position, '{_RAW_TYPES.get(c, 'double')}' AS data_type,
  count(CASE WHEN {('NOT isnan(' + c + ')') if c in DOUBLES else c + ' IS NOT NULL'} THEN 1 END) AS non_null,
  {'true' if c in DOUBLES or c == 'student_id' else 'false'} AS is_numeric,
  count(*) AS total_rows, {len(_RAW_COLUMNS)} AS total_columns FROM student_raw"""
    for i, c in enumerate(_RAW_COLUMNS)
)

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM student_raw)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_raw)) AS duplicate_rows
FROM student_raw
"""

NULL_COUNTS_SQL = ANALYSIS_CTE + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT count(*) FROM student_raw WHERE {c} IS NULL{(' OR isnan(' + c + ')') if c in DOUBLES else ''}) AS nulls_before,
  (SELECT count(*) FROM imp WHERE {c} IS NULL) AS nulls_after"""
    for c in _RAW_COLUMNS
)

DESCRIBE_NUMERIC_SQL = ANALYSIS_CTE + f"""
, lv AS (SELECT column_name, value FROM (UNPIVOT (SELECT {', '.join(DOUBLES)} FROM imp) ON {', '.join(DOUBLES)}
         INTO NAME column_name VALUE value) WHERE value IS NOT NULL)
SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM lv GROUP BY column_name
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH lv AS (
  SELECT 'gender' AS column_name, gender AS value FROM student_raw WHERE gender IS NOT NULL
  UNION ALL SELECT 'private_tutoring', CASE WHEN private_tutoring THEN 'true' ELSE 'false' END
    FROM student_raw WHERE private_tutoring IS NOT NULL
  UNION ALL SELECT 'pass_fail', pass_fail FROM student_raw WHERE pass_fail IS NOT NULL
), f AS (SELECT column_name, value, count(*) AS c FROM lv GROUP BY 1, 2)
, t AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value ASC) AS rn FROM f)
SELECT column_name, sum(c) AS n, count(*) AS distinct_values,
  max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN c END) AS top_count
FROM t GROUP BY column_name
"""

GROUP_MEASURES = [
    "daily_study_hours", "attendance_rate", "sleep_hours", "stress_level", "motivation_score",
    "parental_education_level", "family_income", "internet_quality", "avg_score", "math_score",
    "reading_score", "writing_score",
]

_GROUP_LONG = ANALYSIS_CTE + f"""
, lv AS (
  SELECT pass_fail, unnest([{', '.join(repr(m) for m in GROUP_MEASURES)}]) AS measure,
    unnest([{', '.join(f'CAST({m} AS DOUBLE)' for m in GROUP_MEASURES)}]) AS value
  FROM af
)
"""

GROUP_PROFILE_SQL = _GROUP_LONG + f"""
SELECT pass_fail, measure, {_r('avg(value)', 2)} AS mean, {_r('median(value)', 2)} AS median,
  {_r('stddev_samp(value)', 2)} AS std
FROM lv WHERE pass_fail IS NOT NULL GROUP BY pass_fail, measure
"""

_CLASS_MEANS = _GROUP_LONG + """
, cm AS (
  SELECT measure, avg(CASE WHEN pass_fail = 'Pass' THEN value END) AS pass_mean,
    avg(CASE WHEN pass_fail = 'Fail' THEN value END) AS fail_mean, stddev_samp(value) AS sd
  FROM lv GROUP BY measure
)
"""

GROUP_MEAN_DIFF_SQL = _CLASS_MEANS + f"""
SELECT measure, {_r('pass_mean', 3)} AS pass_mean, {_r('fail_mean', 3)} AS fail_mean,
  {_r('pass_mean - fail_mean', 3)} AS diff,
  {_r('CASE WHEN fail_mean <> 0 THEN (pass_mean - fail_mean) / abs(fail_mean) * 100 END', 3)} AS pct_diff,
  CAST(row_number() OVER (ORDER BY pass_mean - fail_mean DESC NULLS LAST, measure) AS INTEGER) AS diff_rank
FROM cm
"""

STANDARDIZED_MEAN_DIFF_SQL = _CLASS_MEANS + """
, s AS (SELECT measure, CASE WHEN sd <> 0 THEN (pass_mean - fail_mean) / sd END AS smd FROM cm)
SELECT measure, smd, CASE WHEN smd >= 0 THEN 'Pass higher' WHEN smd < 0 THEN 'Fail higher' END AS direction,
  CAST(row_number() OVER (ORDER BY smd ASC NULLS LAST, measure) AS INTEGER) AS smd_rank
FROM s
"""

NOTEBOOK_SQL = {
    "impute_exact_median": IMPUTE_EXACT_MEDIAN_SQL,
    "analysis_frame": ANALYSIS_FRAME_SQL,
    "study_hours_bands": STUDY_HOURS_BANDS_SQL,
    "attendance_quintiles": ATTENDANCE_QUINTILES_SQL,
    "sleep_bands": SLEEP_BANDS_SQL,
    "motivation_bands": MOTIVATION_BANDS_SQL,
    "tutoring_comparison": TUTORING_COMPARISON_SQL,
    "tutoring_outcome_crosstab": TUTORING_OUTCOME_CROSSTAB_SQL,
    "tutoring_score_long": TUTORING_SCORE_LONG_SQL,
    "income_log_transform": INCOME_LOG_TRANSFORM_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "target_correlation": TARGET_CORRELATION_SQL,
    "early_warning_correlation": EARLY_WARNING_CORRELATION_SQL,
    "box_stats": BOX_STATS_SQL,
    "outlier_rows": OUTLIER_ROWS_SQL,
    "box_stats_by_group": BOX_STATS_BY_GROUP_SQL,
    "study_hours_histogram": STUDY_HOURS_HISTOGRAM_SQL,
    "study_hours_density": STUDY_HOURS_DENSITY_SQL,
    "score_histogram_by_label": SCORE_HISTOGRAM_BY_LABEL_SQL,
    "trend_lines": TREND_LINES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "describe_categorical": DESCRIBE_CATEGORICAL_SQL,
    "group_profile": GROUP_PROFILE_SQL,
    "group_mean_diff": GROUP_MEAN_DIFF_SQL,
    "standardized_mean_diff": STANDARDIZED_MEAN_DIFF_SQL,
}
