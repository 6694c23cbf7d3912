"""The producer: clean the raw export and publish one JSON message per record.

Publishing is a distributed write: executors encode and send their own
rows, nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.operators.cleaning import Keep, dedup_rows, fill_from_groups, fill_group_medians, mean_stat
from cohort_analytics.schema import LABEL_COLUMN, RECORD_COLUMNS
from cohort_analytics.sources.messages import encode_records_json
from cohort_analytics.sources.records import conform_records, rename_label_alias, select_canonical


def clean_for_publish(raw: DataFrame, keep: Keep | None = None) -> DataFrame:
    """Producer cleaning of raw export rows.

    Records are typed (NaN read as NULL) and exact duplicates dropped. NULL
    income takes the approximate median of its parental education level,
    then of the partly filled column. NULL sleep, then NULL stress, take the
    mean of their raw label group (NULL label is no group), then of the
    partly filled column. Only the 15 record fields are published.
    Filling from the label group lets the outcome leak into sleep and
    stress; models train on unimputed rows for that reason.
    The fills read the distinct rows several times. With ``keep`` (see
    ``kept_frames``) these are kept, so that the export is read once.
    """
    others = [c for c in raw.columns if c not in RECORD_COLUMNS and c != "final_result"]
    typed = conform_records(raw, keep=others, fill_absent=False)
    distinct = dedup_rows(typed)
    if keep is not None:
        distinct = keep(distinct)
    out = fill_group_medians(distinct, {"family_income": "parental_education_level"}, approximate=True, keep=keep)
    if LABEL_COLUMN in distinct.columns:
        for target in ("sleep_hours", "stress_level"):
            out = fill_from_groups(out, target, LABEL_COLUMN, mean_stat, base=distinct, keep=keep)
    return select_canonical(rename_label_alias(out))


def publish(records: DataFrame, topic, max_records: int | None = None) -> DataFrame:
    """Publish records as unkeyed JSON messages; ``max_records`` caps how many (0 sends none).

    Returns the published values.
    """
    if max_records is not None:
        if max_records <= 0:
            return records.limit(0).select(F.lit(None).cast("string").alias("value"))
        records = records.limit(max_records)
    values = encode_records_json(records, fields=[c for c in RECORD_COLUMNS if c in records.columns]).select(
        F.col("json").alias("value")
    )
    topic.write(values)
    return values
