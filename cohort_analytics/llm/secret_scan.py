"""Secrets in every version of every text, with a ledger that spares known texts a second scan."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents
from cohort_analytics.sources.tables import path_exists


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have some length for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key up to its END line. Without one, the lines of base64 that follow, after headers such as DEK-Info.
#: Line breaks may be written as \\n, as in JSON. Of the key's lines only the last one may be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s*+[A-Z][A-Za-z-]*+:\x20[^\r\n]*+)*+(?:(?:[\s\"'>]|\\[rn])++[A-Za-z0-9+/]{16,}+={0,2})++"
    r"(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/]{1,15}+={0,2}(?=[\x20\t\"',]*+(?:[\r\n\\]|\z)))?)?"
)
RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Tokens with a provider's prefix, signed web tokens, and private keys.
    Rule(
        "issued",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"
        rf"|{PRIVATE_KEY}",
    ),
)
MASK = "[SECRET]"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Names a set of rules by its content, so that a changed rule scans everything again."""
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def blob_id(text: str) -> Column:
    """The content address of a text; a null text is the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The leftmost non-overlapping matches of a rule as (start, rule order, end, kind), in code points.

    The lengths of the matches and of the texts between them add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"))
    place = "struct<start:int,rule:int,end:int,kind:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{place}>").alias("found"))

    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        end = start + F.coalesce(F.char_length(step["match"]), F.lit(0))
        value = F.regexp_extract(step["match"], rule.pattern, rule.group)
        kind = F.lit(rule.kind).alias("kind")
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"), kind)
        counts = step["match"].isNotNull() & (F.char_length(value) >= rule.least)
        found = F.when(counts, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(f"array<{place}>").alias("found"))

    found = F.aggregate(steps, empty, advance, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{place}>"))


def scan_unseen(versions: DataFrame, text: str, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """New ledger rows: blob, rules_version and spans of every text that these rules haven't scanned yet.

    ``versions`` holds one row for each historical version of each path. Equal texts are one
    blob and are scanned once. ``ledger`` has the rows of earlier scans; append the result to it.
    """
    version = rules_version(rules)
    blobs = versions.select(blob_id(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == version).select("blob"), "blob", "left_anti")
    found = [_spans(F.col("content"), rule, order) for order, rule in enumerate(rules)]
    spans = F.array_sort(F.concat(*found)).alias("spans")
    return blobs.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules_version"), spans)


def update_ledger(versions: DataFrame, text: str, folder: str, rules=RULES) -> DataFrame:
    """Scans the texts that the ledger in ``folder`` lacks, adds them to it, and returns the whole ledger.

    The folder must be shared by all executors. Runs at the same time may both add a text; it is returned once.
    """
    spark = versions.sparkSession
    ledger = spark.read.parquet(folder) if path_exists(spark, folder) else None
    scan_unseen(versions, text, ledger, rules).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).dropDuplicates(["blob", "rules_version"])


def findings_by_path(versions: DataFrame, path: str, text: str, ledger: DataFrame, rules=RULES) -> DataFrame:
    """The spans of every version: path, blob and spans, which are empty for a text without secrets."""
    found = ledger.where((F.col("rules_version") == rules_version(rules)) & (F.size("spans") > 0))
    paths = versions.select(F.col(path), blob_id(text).alias("blob"))
    joined = paths.join(found.select("blob", "spans"), "blob", "left")
    nothing = F.array().cast(found.schema["spans"].dataType)
    return joined.select(path, "blob", F.coalesce("spans", nothing).alias("spans"))


def mask_secrets(docs: DataFrame, text: str, rules=RULES) -> DataFrame:
    """The documents with every secret replaced by a mask; all rows and columns stay."""
    ledger = scan_unseen(docs, text, rules=rules).where(F.size("spans") > 0)
    found = ledger.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_blob", blob_id(text)).join(found, "_blob", "left")
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def mask(state: Column, span: Column) -> Column:
        kept = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        shown = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), shown.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col(text), state["at"] + 1, F.char_length(text)))
    masked = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.aggregate("_spans", begun, mask, rest))
    return joined.withColumn(text, masked).select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, folder: str, ledger_folder: str | None = None) -> DataFrame:
    """The secrets of every document: counts of the common kinds, a digest of their places, and all places.

    With a ``ledger_folder``, texts that an earlier run scanned by the same rules are not scanned again.
    """
    docs = documents(spark, folder)
    ledger = update_ledger(docs, "text", ledger_folder) if ledger_folder else scan_unseen(docs, "text")
    found = findings_by_path(docs, "doc_id", "text", ledger)
    common = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(_listed(common).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))
