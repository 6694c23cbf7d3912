"""Exploratory analysis of the raw export as distributed jobs.

The analysis frame is the raw export with label-free imputation (exact
interpolated medians), a numeric outcome, the mean score and log income.
Every cohort, correlation and distribution table below derives from it, or
from the raw export as stored where a table describes raw data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions.binning import Bands
from cohort_analytics.functions.labels import target_encoded
from cohort_analytics.functions.numeric import log1p_or_null, nan_to_null, row_mean
from cohort_analytics.operators.cleaning import fill_group_medians
from cohort_analytics.operators.cohorts import band_table, group_table, quantile_band_table
from cohort_analytics.operators.distributions import (
    box_stats,
    correlation_matrix,
    correlations_with,
    histogram,
    indicator_correlations,
    kernel_density,
    outlier_values,
    ranked_correlations,
    seeded_sample,
    trend_lines,
)
from cohort_analytics.operators.profiling import (
    describe_numeric,
    describe_text,
    duplicate_count,
    every_column,
    long_values,
    missing_counts,
    table_profile,
)
from cohort_analytics.operators.quantiles import exact_quantiles
from cohort_analytics.schema import DOUBLE_COLUMNS, ID_COLUMN, RECORD_COLUMNS, SCORE_COLUMNS
from cohort_analytics.sources.tables import read_table, read_table_with_row_key

ROW_KEY = "_row_key"
IMPUTED_COLUMNS = ("family_income", "sleep_hours", "stress_level")

# Stress is imputed per motivation band: [0,25], (25,50], (50,75], (75,100].
MOTIVATION_QUARTER_BANDS = Bands([0, 25, 50, 75, 100], ["0-25", "26-50", "51-75", "76-100"])
# Daily study hours bands.
STUDY_HOURS_BANDS = Bands(
    [0, 3, 3.5, 4, 4.5, 5, 6, float("inf")],
    ["<=3h", "3-3.5h", "3.5-4h", "4-4.5h", "4.5-5h", "5-6h", ">6h"],
)
# Sleep hours bands.
SLEEP_BANDS = Bands([0, 5, 6, 7, 8, 9, 10, 12], ["<=5h", "5-6h", "6-7h", "7-8h", "8-9h", "9-10h", "10-12h"])
# Motivation score bands.
MOTIVATION_BANDS = Bands([0, 20, 40, 60, 80, 100], ["0-20", "21-40", "41-60", "61-80", "81-100"])

# Measures compared between outcome groups.
GROUP_MEASURES = [
    "daily_study_hours",
    "attendance_rate",
    "sleep_hours",
    "stress_level",
    "motivation_score",
    "parental_education_level",
    "family_income",
    "internet_quality",
    "avg_score",
    "math_score",
    "reading_score",
    "writing_score",
]
# Columns of the correlation matrix.
CORRELATION_COLUMNS = [
    "daily_study_hours",
    "attendance_rate",
    "sleep_hours",
    "stress_level",
    "motivation_score",
    "parental_education_level",
    "family_income",
    "internet_quality",
    "math_score",
    "reading_score",
    "writing_score",
    "avg_score",
    "target_encoded",
]
# Measures of the per-outcome box plots.
BOX_MEASURES = [
    "motivation_score",
    "daily_study_hours",
    "attendance_rate",
    "sleep_hours",
    "stress_level",
    "parental_education_level",
    "log_family_income",
    "internet_quality",
]
TREND_X = ["attendance_rate", "stress_level", "motivation_score"]
SCORE_MEANS = ["math_score", "reading_score", "writing_score", "avg_score"]
TUTORING_GROUPS = ["untutored", "tutored"]


def _pct(c: str) -> Column:
    return F.round(F.avg(c) * 100.0, 2)


def raw_records(spark: SparkSession, data_dir: str, row_key: bool = False) -> DataFrame:
    """The raw export with NaN read as NULL; optionally with a stable row key."""
    df = read_table_with_row_key(spark, data_dir, "student_raw", ROW_KEY) if row_key else read_table(
        spark, data_dir, "student_raw"
    )
    return df.withColumns({c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS if c in df.columns})


def impute_exact_median(raw: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Label-free imputation of ``columns`` with exact interpolated medians.

    Income by parental education, sleep by age, stress by motivation band;
    rows left NULL (NULL key, out-of-band value, group without values) take
    the median of the whole partly filled column. The three fills read
    different columns, so all statistics come from the same input.
    """
    base = raw.withColumns({c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS if c in raw.columns})
    keys = {
        "family_income": F.col("parental_education_level"),
        "sleep_hours": F.col("age"),
        "stress_level": MOTIVATION_QUARTER_BANDS.index("motivation_score"),
    }
    return fill_group_medians(base, {c: keys[c] for c in columns})


def with_analysis_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "target_encoded": target_encoded(F.col("pass_fail")),
            "avg_score": row_mean(SCORE_COLUMNS),
            "log_family_income": log1p_or_null(F.col("family_income")),
        }
    )


def analysis_frame(
    spark: SparkSession, data_dir: str, row_key: bool = False, imputed: Sequence[str] = IMPUTED_COLUMNS
) -> DataFrame:
    """Raw export with ``imputed`` columns filled, plus target_encoded, avg_score and log_family_income.

    A table that reads only some of the imputed columns names them, which spares the others' medians.
    """
    raw = raw_records(spark, data_dir, row_key)
    keep = [ID_COLUMN, *RECORD_COLUMNS] + ([ROW_KEY] if row_key else [])
    return with_analysis_columns(impute_exact_median(raw.select(*keep), imputed))


def impute_exact_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_exact_median(raw_records(spark, data_dir).select(ID_COLUMN, *RECORD_COLUMNS))


def analysis_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's analysis frame (see :func:`analysis_frame`)."""
    return analysis_frame(spark, data_dir)


# Profiles of the raw export.

def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-missing count and numeric flag of each raw column, with the table shape."""
    return table_profile(read_table(spark, data_dir, "student_raw"))


def duplicate_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw export that repeat an earlier identical row."""
    return duplicate_count(read_table(spark, data_dir, "student_raw"))


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column before and after label-free imputation."""
    raw = read_table(spark, data_dir, "student_raw")
    before = missing_counts(raw, "nulls_before")
    after = missing_counts(impute_exact_median(raw), "nulls_after")
    return before.join(after, "column_name", "left").select("column_name", "nulls_before", "nulls_after")


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the double fields after imputation."""
    imputed = impute_exact_median(raw_records(spark, data_dir))
    return describe_numeric(imputed, DOUBLE_COLUMNS)


def describe_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count and most frequent value of gender, tutoring and label."""
    return describe_text(read_table(spark, data_dir, "student_raw"), ["gender", "private_tutoring", "pass_fail"])


def income_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + income) for every raw row, incomes as stored."""
    raw = read_table(spark, data_dir, "student_raw")
    income = nan_to_null(F.col("family_income"))
    return raw.select(ID_COLUMN, "family_income", log1p_or_null(income).alias("log_family_income"))


def gender_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per gender spelling (NULL as gender_missing) for every analysis row.

    The spellings become columns, so their distinct values are read first.
    """
    frame = analysis_frame(spark, data_dir, imputed=())
    return dummy_columns(frame, "gender", keep=[ID_COLUMN, "gender"])


def dummy_columns(df: DataFrame, column: str, keep=()) -> DataFrame:
    """0.0/1.0 indicator columns ``<column>_<value>`` for each distinct value, none dropped.

    Tables compare column names without case, so a value whose name is taken
    gets a number: ``Female`` and ``female`` give ``gender_Female`` and
    ``gender_female_2``.
    """
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    c = F.col(column)
    missing = f"{column}_missing"
    taken = {missing.lower(), *(k.lower() for k in keep)}
    cols = []
    for v in sorted(values):
        name, copy = f"{column}_{v}", 1
        while name.lower() in taken:
            copy += 1
            name = f"{column}_{v}_{copy}"
        taken.add(name.lower())
        cols.append(F.coalesce((c == F.lit(v)).cast("double"), F.lit(0.0)).alias(name))
    return df.select(*keep, *cols, c.isNull().cast("double").alias(missing))


# Cohort tables.

def study_hours_bands(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Pass rate, mean score and median study time per study-hours band."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    out = band_table(
        spark,
        frame,
        "daily_study_hours",
        STUDY_HOURS_BANDS,
        {"pass_rate_pct": _pct("target_encoded"), "avg_score": F.round(F.avg("avg_score"), 2)},
        {"median_study_hours": ("daily_study_hours", None)},
    )
    return out.select("band_index", "band", "n", "pass_rate_pct", "avg_score", "median_study_hours")


def attendance_quintiles(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Pass rate and mean scores per attendance quintile band (repeated cut points merge)."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    measures = {
        "min_attendance": F.round(F.min("attendance_rate"), 3),
        "max_attendance": F.round(F.max("attendance_rate"), 3),
        "pass_rate_pct": _pct("target_encoded"),
        **{c: F.round(F.avg(c), 3) for c in SCORE_MEANS[3:] + SCORE_MEANS[:3]},
    }
    out = quantile_band_table(frame, "attendance_rate", [0, 0.2, 0.4, 0.6, 0.8, 1.0], measures)
    return out.select(
        "band_index", "lower_edge", "upper_edge", "n", "min_attendance", "max_attendance", "pass_rate_pct",
        "avg_score", "math_score", "reading_score", "writing_score",
    )


def sleep_bands(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Stress, mean score and pass rate per sleep band."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=("sleep_hours", "stress_level"))
    out = band_table(
        spark,
        frame,
        "sleep_hours",
        SLEEP_BANDS,
        {
            "stress_mean": F.round(F.avg("stress_level"), 2),
            "avg_score": F.round(F.avg("avg_score"), 2),
            "pass_rate_pct": _pct("target_encoded"),
        },
        {"stress_median": ("stress_level", 2)},
    )
    return out.select("band_index", "band", "n", "stress_mean", "stress_median", "avg_score", "pass_rate_pct")


def motivation_bands(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Pass rate, mean score, study hours and stress per motivation band."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=("stress_level",))
    out = band_table(
        spark,
        frame,
        "motivation_score",
        MOTIVATION_BANDS,
        {
            "pass_rate_pct": _pct("target_encoded"),
            "avg_score": F.round(F.avg("avg_score"), 2),
            "daily_study_hours": F.round(F.avg("daily_study_hours"), 2),
            "stress_level": F.round(F.avg("stress_level"), 2),
        },
    )
    return out.select("band_index", "band", "n", "pass_rate_pct", "avg_score", "daily_study_hours", "stress_level")


def _tutoring_group() -> Column:
    flag = F.col("private_tutoring")
    return F.when(flag, F.lit("tutored")).when(~flag, F.lit("untutored"))


def tutoring_comparison_of(spark: SparkSession, frame: DataFrame) -> DataFrame:
    measures = {
        "pass_rate_pct": _pct("target_encoded"),
        **{c: F.round(F.avg(c), 2) for c in ["avg_score", "math_score", "reading_score", "writing_score",
                                            "motivation_score", "daily_study_hours"]},
    }
    return group_table(spark, frame, _tutoring_group(), TUTORING_GROUPS, measures, "group_index", "tutoring_group")


def tutoring_comparison(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Untutored versus tutored: size, pass rate, mean scores, motivation and study hours."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    return tutoring_comparison_of(spark, frame)


def tutoring_outcome_crosstab(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Row percentages of each label spelling within the untutored and tutored groups."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    rows = frame.where(F.col("private_tutoring").isNotNull() & F.col("pass_fail").isNotNull()).select(
        _tutoring_group().alias("tutoring_group"), "pass_fail"
    )
    pairs = rows.groupBy("tutoring_group", "pass_fail").agg(F.count(F.lit(1)).alias("c"))
    sizes = pairs.groupBy("tutoring_group").agg(F.sum("c").alias("size"))
    labels = pairs.select("pass_fail").distinct()
    # Every label present anywhere, paired with each of the (at most two) groups present.
    grid = labels.select(
        "pass_fail", F.explode(F.array(*[F.lit(g) for g in TUTORING_GROUPS])).alias("tutoring_group")
    ).join(F.broadcast(sizes), "tutoring_group")
    out = grid.join(pairs, ["tutoring_group", "pass_fail"], "left")
    return out.select(
        "tutoring_group",
        "pass_fail",
        F.round(100.0 * F.coalesce(F.col("c"), F.lit(0)) / F.col("size"), 2).alias("pct"),
    )


def tutoring_score_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tutoring comparison's four score means as (group, score type, mean) rows."""
    wide = tutoring_comparison(spark, data_dir)
    return wide.unpivot(["tutoring_group"], SCORE_MEANS, "score_type", "score_mean")


# Group comparisons.

def _measures_long(frame: DataFrame, ids=("pass_fail",)) -> DataFrame:
    return long_values(frame, GROUP_MEASURES, list(ids), name="measure")


def group_profile(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Mean, interpolated median and std of twelve measures per label spelling."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    frame = frame.where(F.col("pass_fail").isNotNull())
    long = _measures_long(frame)
    moments = long.groupBy("pass_fail", "measure").agg(
        F.round(F.avg("value"), 2).alias("mean"), F.round(F.stddev_samp("value"), 2).alias("std")
    )
    medians = exact_quantiles(long, "value", {"median": 0.5}, ["pass_fail", "measure"]).withColumn(
        "median", F.round("median", 2)
    )
    out = moments.join(medians, ["pass_fail", "measure"], "left")
    return out.select("pass_fail", "measure", "mean", "median", "std")


def _class_means(frame: DataFrame) -> DataFrame:
    """Per measure: Pass and Fail means and the whole-table sample std."""
    long = _measures_long(frame)
    label = F.col("pass_fail")
    return long.groupBy("measure").agg(
        F.avg(F.when(label == "Pass", F.col("value"))).alias("pass_mean"),
        F.avg(F.when(label == "Fail", F.col("value"))).alias("fail_mean"),
        F.stddev_samp("value").alias("sd"),
    )


def group_mean_diff(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Pass and Fail means per measure, their difference and relative difference."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    means = _class_means(frame)
    diff = F.col("pass_mean") - F.col("fail_mean")
    pct = F.when((F.col("fail_mean") != 0), diff / F.abs(F.col("fail_mean")) * 100.0)
    # Twelve rows, one per measure: a global window is cheap here.
    w = Window.orderBy(F.col("_diff").desc_nulls_last(), F.col("measure"))
    return means.withColumn("_diff", diff).select(
        "measure",
        F.round("pass_mean", 3).alias("pass_mean"),
        F.round("fail_mean", 3).alias("fail_mean"),
        F.round("_diff", 3).alias("diff"),
        F.round(pct, 3).alias("pct_diff"),
        F.row_number().over(w).cast("int").alias("diff_rank"),
    )


def standardized_mean_diff(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """(Pass mean - Fail mean) / whole-table std per measure, with its direction."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    means = _class_means(frame)
    smd = F.when(F.col("sd") != 0, (F.col("pass_mean") - F.col("fail_mean")) / F.col("sd"))
    w = Window.orderBy(F.col("smd").asc_nulls_last(), F.col("measure"))
    return means.withColumn("smd", smd).select(
        "measure",
        "smd",
        F.when(F.col("smd") >= 0, F.lit("Pass higher")).when(F.col("smd") < 0, F.lit("Fail higher")).alias("direction"),
        F.row_number().over(w).cast("int").alias("smd_rank"),
    )


# Correlations.

def correlation_matrix_job(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Pearson r of every ordered pair of behaviour measures, scores and outcome."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    return correlation_matrix(frame, CORRELATION_COLUMNS, 3)


def _target_correlations(frame: DataFrame) -> DataFrame:
    numeric = frame.withColumn("private_tutoring", F.col("private_tutoring").cast("double"))
    features = DOUBLE_COLUMNS + ["private_tutoring", "avg_score"]
    plain = correlations_with(numeric, "target_encoded", features)
    dummies = indicator_correlations(frame, "gender", "target_encoded", "gender_")
    return plain.unionByName(dummies)


def target_correlation(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Correlation of each feature with the numeric outcome, strongest first."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    return ranked_correlations(_target_correlations(frame))


def early_warning_correlation(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Target correlations of features known before exams (no scores, no mean score)."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    corr = _target_correlations(frame)
    return ranked_correlations(corr.where(~F.col("feature").isin(*SCORE_MEANS)))


# Distributions.

def _raw_long(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "student_raw")
    return long_values(raw, DOUBLE_COLUMNS, [ID_COLUMN])


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of each double field as stored."""
    found = box_stats(_raw_long(spark, data_dir), ["column_name"])
    out = every_column(found, DOUBLE_COLUMNS, ["n", "outliers"])
    return out.select(
        "column_name", "n", "q1", "median", "q3", "iqr", "low_fence", "high_fence",
        "lower_whisker", "upper_whisker", "outliers",
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value beyond its column's box-plot fences, with its side."""
    long = _raw_long(spark, data_dir)
    fences = box_stats(long, ["column_name"])
    return outlier_values(long, fences, ["column_name"], keep=[ID_COLUMN])


def box_stats_by_group(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics of eight behaviour measures per label spelling."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir)
    frame = frame.where(F.col("pass_fail").isNotNull())
    long = long_values(frame, BOX_MEASURES, ["pass_fail"], name="measure")
    out = box_stats(long, ["pass_fail", "measure"])
    return out.select("pass_fail", "measure", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def study_hours_histogram(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Density histogram of study hours in 35 shared bins per label spelling."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    return histogram(frame, "daily_study_hours", "pass_fail", 35)


def score_histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exam score value for each label spelling and score, over every raw row.

    These are the score distributions that the score pair view shows on its
    diagonal, counted over the whole table instead of a drawn sample. Scores
    take few distinct values, so the partial counts are small before the
    shuffle.
    """
    frame = raw_records(spark, data_dir).where(F.col("pass_fail").isNotNull())
    long = long_values(frame, SCORE_COLUMNS, ["pass_fail"], name="score_type", value="score")
    return (
        long.where(F.col("score").isNotNull())
        .groupBy("pass_fail", "score_type", "score")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("pass_fail", "score_type", "score", "count")
    )


def study_hours_density(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Gaussian kernel density of study hours per label on a 200-point grid."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=())
    return kernel_density(frame, "daily_study_hours", "pass_fail", 200)


def trend_lines_job(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Least-squares lines of the mean score on attendance, stress and motivation."""
    frame = frame if frame is not None else analysis_frame(spark, data_dir, imputed=("stress_level",))
    return trend_lines(frame, "avg_score", TREND_X)


def sample_students(spark: SparkSession, data_dir: str, n: int = 6000, seed: int = 42) -> DataFrame:
    """A repeatable simple random sample of analysis rows for scatter and pair views."""
    frame = analysis_frame(spark, data_dir, row_key=True)
    return seeded_sample(frame, n, seed, ROW_KEY).drop(ROW_KEY)


#: The tables of the exploration that read the analysis frame, each by its own job.
FRAME_TABLES = {
    "study_hours_bands": study_hours_bands,
    "attendance_quintiles": attendance_quintiles,
    "sleep_bands": sleep_bands,
    "motivation_bands": motivation_bands,
    "tutoring_comparison": tutoring_comparison,
    "tutoring_outcome_crosstab": tutoring_outcome_crosstab,
    "group_profile": group_profile,
    "group_mean_diff": group_mean_diff,
    "standardized_mean_diff": standardized_mean_diff,
    "correlation_matrix": correlation_matrix_job,
    "target_correlation": target_correlation,
    "early_warning_correlation": early_warning_correlation,
    "box_stats_by_group": box_stats_by_group,
    "histogram": study_hours_histogram,
    "density": study_hours_density,
    "trend_lines": trend_lines_job,
}
#: Those that describe the raw export.
RAW_TABLES = {
    "table_profile": table_profile_job,
    "duplicate_count": duplicate_count_job,
    "null_counts": null_counts_job,
    "describe_categorical": describe_categorical_job,
    "box_stats": box_stats_job,
}


def explore_student_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All summary tables of the exploration as one table of (analysis, row JSON).

    Lists of single students (samples, outliers) stay jobs of their own. The
    analysis frame is built once and persisted; every cohort, comparison,
    correlation and distribution table is derived from it.
    """
    frame = analysis_frame(spark, data_dir).persist()
    tables = {name: job(spark, data_dir) for name, job in RAW_TABLES.items()}
    tables["describe_numeric"] = describe_numeric(frame, DOUBLE_COLUMNS)
    tables |= {name: job(spark, data_dir, frame) for name, job in FRAME_TABLES.items()}
    parts = [
        t.select(F.lit(name).alias("analysis"), F.to_json(F.struct(*[F.col(c) for c in t.columns])).alias("row_json"))
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
