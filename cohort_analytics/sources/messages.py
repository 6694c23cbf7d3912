"""Message stream codec: JSON payloads of student records in a topic envelope.

Decoding is one ``from_json`` per message with the fixed record schema, so
it runs inside whole-stage generated code on the executors. A field of the
wrong JSON type becomes NULL while the other fields keep their values; a
value that is not a JSON object decodes to NULL in every field. Validation
tells those two cases apart so that bad messages can be set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.schema import ID_COLUMN, ID_RECORD_SCHEMA, RECORD_COLUMNS

# Quoted "NaN" or "Infinity" is text, not a number. A field that fails to
# convert puts the whole value into the corrupt-record column.
_CORRUPT = "_corrupt_record"
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_JSON_OPTIONS = {**_STRICT, "columnNameOfCorruptRecord": _CORRUPT}
_PARSE_SCHEMA = T.StructType(list(ID_RECORD_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType(), True)])
# An object without inner braces and without text around it.
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*+\}[ \t\r\n]*\z"
_PARSED = "_payload"
_OK = "_is_object"


def value_text(value: str | Column = "value") -> Column:
    """The message value as text; invalid UTF-8 bytes are replaced."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed payload struct and whether the value is one JSON object.

    The value is parsed once per message. Later projections only read fields
    of the struct column, and Spark does not inline an expensive expression
    that is read many times, so the parse is not repeated per field. Only values with
    inner braces or faulty fields are parsed again, to see whether they are one object.
    """
    if _PARSED in df.columns:
        return df
    text = value_text(value)
    # As the only element of an array, an object can't be followed by other text.
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    # Named once: Spark computes an expression that occurs twice for every row, needed or not.
    single = F.transform(objects, lambda o: o.isNotNull()) == F.array(F.lit(True))
    parsed = df.select("*", F.from_json(text, _PARSE_SCHEMA, _JSON_OPTIONS).alias(_PARSED))
    flat = text.rlike(_FLAT_OBJECT) & F.col(f"{_PARSED}.{_CORRUPT}").isNull()
    ok = F.coalesce(F.is_valid_utf8(F.col(value).cast("string")) & F.when(flat, F.lit(True)).otherwise(single), F.lit(False))
    return parsed.select("*", ok.alias(_OK))


def payload_fields(parsed: DataFrame) -> list[Column]:
    """The 16 typed fields of a parsed frame; NULL in all of them for a non-object value."""
    cols = []
    for field in ID_RECORD_SCHEMA.fields:
        c = F.when(F.col(_OK), F.col(f"{_PARSED}.{field.name}"))
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return cols


def decode_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the 16 typed payload fields (``student_id`` and the record fields).

    Absent, JSON null and wrongly typed fields are NULL; unknown names are
    ignored; field names match exactly. Non-object values give NULL in all
    16 fields.
    """
    keep = [c for c in df.columns if c not in (_PARSED, _OK)]
    parsed = parse_values(df, value)
    return parsed.select(*keep, *payload_fields(parsed))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Typed record fields of every envelope with its topic, partition, offset and time.

    One output row per envelope row, replayed rows included. No cleaning.
    """
    decoded = decode_payload(envelopes)
    return decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_received_at"),
        ID_COLUMN,
        *RECORD_COLUMNS,
    )


def with_validation(envelopes: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason``: 'not_object', 'bad_field' or NULL for a valid message.

    A field is bad when it is present and not JSON null but does not decode
    to its type: text for a number, a fraction for the id, anything but
    true/false for the flag. Text fields accept any value. The parsed payload
    stays on the frame, so decoding it afterwards does not parse again.
    """
    parsed = parse_values(envelopes, value)
    reason = F.when(~F.col(_OK), F.lit("not_object")).when(
        F.col(f"{_PARSED}.{_CORRUPT}").isNotNull(), F.lit("bad_field")
    )
    return parsed.withColumn("reason", reason)


def quarantine_bad_messages(envelopes: DataFrame) -> DataFrame:
    """Every envelope that fails validation, as often as it was delivered."""
    checked = with_validation(envelopes)
    return checked.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "reason",
        value_text("value").alias("value_text"),
    )


def encode_records_json(records: DataFrame, fields=None) -> DataFrame:
    """One JSON object per record: the non-NULL fields, named as the columns.

    NULL fields are left out rather than written as null. NaN has no JSON
    spelling and is left out like NULL.
    """
    fields = list(fields or [c for c in [ID_COLUMN, *RECORD_COLUMNS] if c in records.columns])
    kinds = dict(records.dtypes)
    members = [
        (nan_to_null(F.col(c)) if kinds[c] in ("double", "float") else F.col(c)).alias(c)
        for c in fields
    ]
    out = [ID_COLUMN] if ID_COLUMN in records.columns else []
    return records.select(*out, F.to_json(F.struct(*members)).alias("json"))
