"""Early-warning features: typed numerics and categories, one-hot slots, one vector.

The preprocessing is a Spark ML pipeline, so it is fitted once on the
training rows and saved inside the model: category indexing by frequency,
one-hot slots (with a slot for unseen values), median imputation of the
numerics, and a vector with the category slots first. Scores, gender, the
id and the label never enter the vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES_COL = "features"


def present_features(df: DataFrame) -> tuple[list[str], list[str]]:
    """The numeric and categorical features that exist in ``df``."""
    cols = set(df.columns)
    return [c for c in NUMERIC_FEATURES if c in cols], [c for c in CATEGORICAL_FEATURES if c in cols]


def typing_statement(numeric: Sequence[str], categorical: Sequence[str]) -> str:
    """SQL that adds ``<c>_num`` as double and ``<c>_cat`` as text with NULL as 'missing'."""
    parts = ["*"]
    parts += [f"try_cast(`{c}` AS DOUBLE) AS `{c}_num`" for c in numeric]
    parts += [f"coalesce(CAST(`{c}` AS STRING), 'missing') AS `{c}_cat`" for c in categorical]
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def preprocessing(numeric: Sequence[str], categorical: Sequence[str]) -> Pipeline:
    """Typing, category indexing and one-hot encoding, median imputation, assembly."""
    stages = [SQLTransformer(statement=typing_statement(numeric, categorical))]
    slots = []
    if categorical:
        idx = [f"{c}_idx" for c in categorical]
        ohe = [f"{c}_ohe" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=[f"{c}_cat" for c in categorical], outputCols=idx,
                handleInvalid="keep", stringOrderType="frequencyDesc",
            )
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"))
        slots += ohe
    if numeric:
        filled = [f"{c}_imp" for c in numeric]
        stages.append(Imputer(inputCols=[f"{c}_num" for c in numeric], outputCols=filled, strategy="median"))
        slots += filled
    stages.append(VectorAssembler(inputCols=slots, outputCol=FEATURES_COL, handleInvalid="keep"))
    return Pipeline(stages=stages)


def slot_names(df: DataFrame, features_col: str = FEATURES_COL) -> list[str]:
    """Names of the vector slots from the column's ML attribute metadata.

    A category slot is named ``<feature>=<value>``; an imputed numeric slot
    is named after its feature; a slot without a name is ``feature_<i>``.
    """
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    size = meta.get("num_attrs", 0)
    names = [None] * size
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a.get("name")
    out = []
    for i, n in enumerate(names):
        if not n:
            out.append(f"feature_{i}")
            continue
        for suffix in ("_ohe_", "_imp"):
            n = n.replace(suffix, "=" if suffix == "_ohe_" else "")
        out.append(n.replace("_cat=", "="))
    return out


def vector_rows(df: DataFrame, keep: Sequence[str] = (), features_col: str = FEATURES_COL) -> DataFrame:
    """Feature vectors as double arrays next to the ``keep`` columns."""
    return df.select(*keep, vector_to_array(F.col(features_col)).alias("features"))
