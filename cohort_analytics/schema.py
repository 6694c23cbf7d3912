"""Student record schema and the constants that the cleaning rules share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 record fields in canonical order, with their wire types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("gender", T.StringType()),
    ("age", T.DoubleType()),
    ("parental_education_level", T.DoubleType()),
    ("family_income", T.DoubleType()),
    ("daily_study_hours", T.DoubleType()),
    ("attendance_rate", T.DoubleType()),
    ("sleep_hours", T.DoubleType()),
    ("stress_level", T.DoubleType()),
    ("motivation_score", T.DoubleType()),
    ("private_tutoring", T.BooleanType()),
    ("internet_quality", T.DoubleType()),
    ("math_score", T.DoubleType()),
    ("reading_score", T.DoubleType()),
    ("writing_score", T.DoubleType()),
    ("pass_fail", T.StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
DOUBLE_COLUMNS = [name for name, kind in RECORD_FIELDS if isinstance(kind, T.DoubleType)]
SCORE_COLUMNS = ["math_score", "reading_score", "writing_score"]

ID_COLUMN = "student_id"
LABEL_COLUMN = "pass_fail"
LEGACY_LABEL_COLUMN = "final_result"
AUDIT_COLUMNS = ["kafka_received_at", "source_generated_at"]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
# A record as it travels in a message: the id first, then the 15 fields.
ID_RECORD_SCHEMA = T.StructType(
    [T.StructField(ID_COLUMN, T.LongType(), True)] + list(RECORD_SCHEMA.fields)
)

# The message envelope of the student topic.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

STUDENT_TOPIC = "student_stream"

# Ranges that the stream cleaner clamps to: (column, low, high).
CLAMP_RANGES = [
    ("attendance_rate", 0.0, 1.0),
    ("sleep_hours", 0.0, 24.0),
    ("math_score", 0.0, 100.0),
    ("reading_score", 0.0, 100.0),
    ("writing_score", 0.0, 100.0),
]

# Fixed fill values of the report cleaner.
REPORT_FILL_VALUES = {
    "family_income": 50000.0,
    "sleep_hours": 7.0,
    "stress_level": 5.0,
    "math_score": 60.0,
    "reading_score": 60.0,
    "writing_score": 60.0,
    "daily_study_hours": 3.0,
    "attendance_rate": 0.85,
    "pass_fail": "pass",
}

# Label spellings read as a pass or a fail, compared trimmed and lower-cased.
PASS_WORDS = ["pass", "passed", "1", "true", "yes", "y"]
FAIL_WORDS = ["fail", "failed", "0", "false", "no", "n"]
PASS_THRESHOLD = 50.0

# Early-warning model inputs: numeric measures and category-like fields.
NUMERIC_FEATURES = [
    "motivation_score",
    "daily_study_hours",
    "attendance_rate",
    "family_income",
    "stress_level",
    "sleep_hours",
]
CATEGORICAL_FEATURES = ["parental_education_level", "private_tutoring", "internet_quality"]
