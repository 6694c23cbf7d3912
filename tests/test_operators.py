"""Unit tests of column functions and generic operators on small hand-built rows."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.functions.binning import Bands, open_ended_label
from cohort_analytics.functions.labels import normalized_label, report_outcome, target_encoded
from cohort_analytics.functions.numeric import log1p_or_null, nan_to_null, pearson, row_mean
from cohort_analytics.operators.cleaning import (
    clamp_ranges,
    exact_median_stat,
    fill_from_groups,
    fill_group_means,
    fill_group_medians,
    keep_earliest_audit,
    mean_stat,
)
from cohort_analytics.operators.distributions import correlation_matrix, correlations_with, pair_correlations, pair_moments, seeded_sample
from cohort_analytics.operators.profiling import describe_numeric, describe_text
from cohort_analytics.operators.quantiles import cumulative_counts, exact_quantiles, global_row_number
from cohort_analytics.plans.notebook import dummy_columns
from cohort_analytics.schema import CLAMP_RANGES
from cohort_analytics.session import kept_frames


def test_label_rule(spark):
    cases = {
        "pass": "Pass", " Passed ": "Pass", "PASS": "Pass", "1": "Pass", "true": "Pass", "y": "Pass", "yes": "Pass",
        "fail": "Fail", "failed": "Fail", "0": "Fail", "no": "Fail", "n": "Fail", "false": "Fail",
        "1.0": "Fail", "72.5": "Pass", "49.9": "Fail", "50": "Pass", "unknown": None, "N/A": None, "": None,
        None: None, "nan": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r["x"]: r["y"] for r in df.select("x", normalized_label(F.col("x")).alias("y")).collect()}
    assert got == cases


def test_report_outcome_and_target(spark):
    df = spark.createDataFrame([("pass",), ("0",), ("1.0",), ("fail",), (None,), ("Pass",)], "x string")
    rows = df.select(report_outcome("x").alias("o"), target_encoded("x").alias("t")).collect()
    assert [r["o"] for r in rows] == ["Pass", "Pass", "Pass", "Fail", "Fail", "Fail"]
    assert [r["t"] for r in rows] == [None, None, None, None, None, 1.0]


def test_bands_are_right_closed(spark):
    bands = Bands([0, 3, 3.5, float("inf")], ["a", "b", "c"])
    values = [-1.0, 0.0, 3.0, 3.0000001, 3.5, 99.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(bands.index("v")).collect()]
    assert got == [None, 0, 0, 1, 1, 2, None, None]


def test_open_ended_label(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 20.0, 20.5, 80.0, 120.0, None]], "v double")
    got = [r[0] for r in df.select(open_ended_label("v", [20, 40, 60, 80], ["a", "b", "c", "d", "e"])).collect()]
    assert got == ["a", "a", "b", "d", "e", "missing"]


def test_numeric_helpers(spark):
    df = spark.createDataFrame(
        [(1.0, None, 3.0, float("nan")), (None, None, None, -1.0), (2.0, 4.0, 6.0, 0.0)], "a double, b double, c double, d double"
    )
    rows = df.select(row_mean(["a", "b", "c"]).alias("m"), nan_to_null("d").alias("n"),
                     log1p_or_null("d").alias("l")).collect()
    assert rows[0]["m"] == 2.0 and rows[1]["m"] is None and rows[2]["m"] == 4.0
    assert rows[0]["n"] is None and rows[1]["n"] == -1.0
    assert rows[1]["l"] is None and rows[2]["l"] == 0.0


def test_pearson_is_null_for_constant_or_short(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None
    lin = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(10)], "x double, y double")
    assert lin.agg(pearson("x", "y")).first()[0] == pytest.approx(1.0)


def _random_groups(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rng.choice(["a", "a", "a", "b", "c"])  # a hot group holding most rows
        v = rng.choice([None, float(rng.randint(0, 40)), rng.random() * 10])
        rows.append((g, v))
    return rows


def test_correlation_matrix_is_pairwise_complete(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(300):
        a = float(rng.normal())
        b = a * 2 + float(rng.normal()) if rng.random() > 0.2 else None
        c = int(rng.integers(0, 9)) if rng.random() > 0.1 else None
        rows.append((a, b, c, 4.0))
    df = spark.createDataFrame(rows, "a double, b double, c int, k double").repartition(4)
    cols = ["a", "b", "c", "k"]
    got = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df, cols, None).collect()}
    assert len(got) == 16
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            xs, ys = np.array(pairs, dtype=float).T
            if np.std(xs) == 0 or np.std(ys) == 0:
                assert got[(x, y)] is None
            else:
                assert got[(x, y)] == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-9)
    order = [(r["x"], r["y"]) for r in correlation_matrix(df, cols, 3).collect()]
    assert order == [(x, y) for x in cols for y in cols]
    empty = correlation_matrix(df.limit(0), cols, 3).collect()
    assert len(empty) == 16 and all(r["r"] is None for r in empty)
    with_target = correlations_with(df, "a", ["b", "c", "k"]).collect()
    assert [r["feature"] for r in with_target] == ["b", "c", "k"]
    assert with_target[0]["r"] == pytest.approx(got[("b", "a")], abs=1e-9)


def test_exact_quantiles_match_numpy(spark):
    rows = _random_groups()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.8, "q4": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], count_name="n").collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
    overall = exact_quantiles(df, "v", probs).first()
    vals = np.array([v for _, v in rows if v is not None])
    for name, p in probs.items():
        assert overall[name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_grouped_quantiles_with_hot_group_and_null_key(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", 1, float(x)) for x in rng.integers(0, 500, 3000)]
    rows += [(None, 1, float(x)) for x in rng.normal(size=40)]
    rows += [("cold", None, 7.0), ("cold", None, 7.0), ("cold", None, None), ("cold", None, 2.5)]
    df = spark.createDataFrame(rows, "g string, h int, v double").repartition(5)
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.9}
    got = {(r["g"], r["h"]): r for r in exact_quantiles(df, "v", probs, ["g", "h"], "n").collect()}
    assert set(got) == {("hot", 1), (None, 1), ("cold", None)}
    for key, r in got.items():
        vals = np.array([v for g, h, v in rows if (g, h) == key and v is not None])
        assert r["n"] == len(vals)
        for name, p in probs.items():
            assert r[name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_cumulative_counts_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 500) / 7 for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    for desc in (False, True):
        got = {r["v"]: r["cum"] for r in cumulative_counts(counts, "v", "n", descending=desc, buckets=16).collect()}
        for v, cum in got.items():
            expected = sum(1 for x in values if (x >= v if desc else x <= v))
            assert cum == expected


def test_fill_group_means_brute_force(spark):
    rows = [
        ("a", 1.0, None, 1), ("a", None, 4.0, 2), ("a", 3.0, 2.0, 3),
        ("b", None, None, 4), ("b", None, 5.0, 5),
        (None, None, 1.0, 6), (None, 9.0, None, 7),
    ]
    df = spark.createDataFrame(rows, "g string, x double, y double, id int").repartition(3)
    got = {r["id"]: r for r in fill_group_means(df, ["x", "y", "absent"], "g").collect()}
    assert fill_group_means(df, ["x", "y"], "g").columns == df.columns
    assert len(got) == len(rows)
    for g, x, y, i in rows:
        for name, v, pos in (("x", x, 1), ("y", y, 2)):
            if v is not None or g is None:
                assert got[i][name] == v
            else:
                vals = [r[pos] for r in rows if r[0] == g and r[pos] is not None]
                assert got[i][name] == (sum(vals) / len(vals) if vals else None)


def test_global_row_number_is_a_sort(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0.1, 0.2, 0.3]) if i % 3 else rng.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, p double").repartition(5)
    out = global_row_number(df, "p", [F.col("p").asc(), F.col("id").asc()], "rk", buckets=8).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r["id"]) for r in sorted(out, key=lambda r: r["rk"])] == [r[0] for r in expected]
    assert sorted(r["rk"] for r in out) == list(range(1, len(rows) + 1))


def test_clamp_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(1.5, -2.0, 130.0), (None, None, None), (0.5, 7.0, 50.0)],
                               "attendance_rate double, sleep_hours double, math_score double")
    once = clamp_ranges(df, CLAMP_RANGES)
    rows = once.collect()
    assert tuple(rows[0]) == (1.0, 0.0, 100.0) and tuple(rows[1]) == (None, None, None)
    assert clamp_ranges(once, CLAMP_RANGES).collect() == rows


def test_fill_from_groups_keeps_rows_and_values(spark):
    rows = [("a", 1.0), ("a", None), ("a", 3.0), ("b", None), ("b", None), (None, None), ("c", 10.0), ("c", 11.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = fill_from_groups(df, "v", "k", exact_median_stat).collect()
    assert len(out) == len(rows)
    got = sorted((r["k"] or "", r["v"]) for r in out)
    # a -> median 2; b and NULL key take the median of the partly filled column.
    partly = sorted([1.0, 2.0, 3.0, 10.0, 11.0])
    fallback = float(np.median(partly))
    assert got == sorted([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", fallback), ("b", fallback), ("", fallback),
                          ("c", 10.0), ("c", 11.0)])
    no_fallback = fill_from_groups(df, "v", "k", mean_stat, fallback=False).collect()
    assert sum(r["v"] is None for r in no_fallback) == 3


def test_keep_earliest_audit(spark):
    import datetime as dt

    t = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    rows = [(1, "x", t[2], t[0]), (1, "x", t[1], t[3]), (1, "x", t[1], t[2]), (2, None, t[3], t[3]), (2, None, t[0], t[1])]
    df = spark.createDataFrame(rows, "a int, b string, kafka_received_at timestamp, source_generated_at timestamp")
    out = keep_earliest_audit(df)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "x", t[1], t[2]), (2, None, t[0], t[1])]
    assert sorted(tuple(r) for r in keep_earliest_audit(out).collect()) == got


def test_seeded_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 5000).withColumn("k", F.xxhash64("id")).withColumn("copy", F.lit(1))
    doubled = df.unionByName(df.withColumn("k", F.xxhash64(F.col("id") + 10**9)))
    a = seeded_sample(doubled, 600, 42, "k")
    b = seeded_sample(doubled.repartition(11), 600, 42, "k")
    ra, rb = sorted(r["k"] for r in a.collect()), sorted(r["k"] for r in b.collect())
    assert len(ra) == 600 and len(set(ra)) == 600 and ra == rb
    assert seeded_sample(df, 10**6, 42, "k").count() == 5000


def test_quantiles_do_not_depend_on_partitioning(spark):
    rows = _random_groups(800, seed=11)
    base = spark.createDataFrame(rows, "g string, v double")
    a = sorted(tuple(r) for r in exact_quantiles(base, "v", {"m": 0.5}, ["g"]).collect())
    b = sorted(tuple(r) for r in exact_quantiles(base.repartition(13, "v"), "v", {"m": 0.5}, ["g"]).collect())
    assert a == b


def test_nan_is_not_a_band(spark):
    assert math.isnan(float("nan"))
    schema = T.StructType([T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([(float("nan"),)], schema)
    assert df.select(Bands([0, 1], ["x"]).label("v")).first()[0] is None


def test_indicator_names_differ_without_case(spark, scratch):
    values = ["Female", "female", "missing", "Missing", None]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "id int, gender string")
    dummy_columns(df, "gender", keep=["id"]).write.parquet(f"{scratch}/dummies")
    rows = spark.read.parquet(f"{scratch}/dummies").collect()
    assert len(rows) == 5 and all(sum(row[1:]) == 1 for row in rows)


@pytest.mark.parametrize("approximate", [False, True])
def test_fill_group_medians_against_brute_force(spark, approximate):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        v = None if i % 9 == 0 else float("nan") if i % 50 == 0 else float(np.round(rng.normal(0, 40), 1))
        rows.append((i, None if i % 31 == 0 else int(i % 4), v, None if i % 4 == 3 or i % 7 == 0 else float(i % 13)))
    df = spark.createDataFrame(rows, "id int, k int, v double, w double")
    got = {r["id"]: (r["v"], r["w"]) for r in fill_group_medians(df, {"v": "k", "w": F.col("k") * 10}, approximate).collect()}

    def median(values):
        # Below 10,000 values, the approximate median is the lower middle one.
        return sorted(values)[(len(values) - 1) // 2] if approximate else float(np.median(values))

    for column, at in ((2, 0), (3, 1)):
        known = {r[0]: r[column] for r in rows if r[column] is not None and not np.isnan(r[column])}
        groups = {}
        for r in rows:
            if r[0] in known and r[1] is not None:
                groups.setdefault(r[1], []).append(known[r[0]])
        filled = known | {r[0]: median(groups[r[1]]) for r in rows if r[0] not in known and r[1] in groups}
        rest = median(list(filled.values()))
        assert {i: v[at] for i, v in got.items()} == pytest.approx({r[0]: filled.get(r[0], rest) for r in rows})


def test_kept_medians_are_computed_once(spark):
    rows = [("a", 1.0, None), ("a", None, 2.0), ("a", None, 2.0), ("b", float("nan"), 5.0), (None, None, None), (None, 9.0, 4.0)]
    read = spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: (read.add(1), row)[1])
    df = spark.createDataFrame(counted, "k string, v double, w double")
    keys = {"v": "k", "w": "k"}
    with kept_frames() as keep:
        filled = fill_group_medians(df, keys, approximate=True, keep=keep)
        assert read.value == len(rows)
        kept = filled.collect()
        # Complete and incomplete rows are read for the columns' medians and for the result.
        assert read.value == 5 * len(rows)
    assert sorted(map(str, kept)) == sorted(map(str, fill_group_medians(df, keys, approximate=True).collect()))


def test_fill_group_medians_of_empty_and_valueless_columns(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "k string, v double")
    assert [r["v"] for r in fill_group_medians(df, {"v": "k"}).collect()] == [None, None]
    assert fill_group_medians(df.limit(0), {"v": "k"}).collect() == []


def test_summaries_keep_columns_without_values(spark):
    df = spark.createDataFrame([(1.0, None, None), (3.0, None, None)], "a double, b double, t string")
    numbers = {r["column_name"]: (r["n"], r["q50"]) for r in describe_numeric(df, ["a", "b"]).collect()}
    assert numbers == {"a": (2, 2.0), "b": (0, None)}
    assert [tuple(r) for r in describe_text(df, ["t"]).collect()] == [("t", 0, 0, None, None)]


@pytest.mark.parametrize("fill", [
    lambda df: fill_group_means(df, ["v"], "k"),
    lambda df: fill_group_medians(df, {"v": "k", "w": "k"}, approximate=True),
])
def test_rows_of_one_large_group_are_filled_in_many_tasks(spark, fill):
    rows = spark.range(4000).select("id", F.lit("same").alias("k"), F.lit(None).cast("double").alias("v"), F.lit(2.0).alias("w"))
    rows = rows.unionByName(spark.createDataFrame([(-1, "same", 7.0, 2.0)], rows.schema))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        filled = fill(rows).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(filled) == 4001 and {r["v"] for r in filled} == {7.0}
    tasks = [r["task"] for r in filled]
    assert max(map(tasks.count, set(tasks))) < 2000


def test_pair_correlations_merge_one_row_per_task(spark):
    draw = random.Random(5)
    rows = [(draw.gauss(1e6, 1.0), None if i % 7 == 0 else draw.random(), 0.1, float(i) if i < 1 else None) for i in range(3000)]
    rows = [(a, b if b is None else b + a - 1e6, c, d) for a, b, c, d in rows]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    pairs = [("a", "b"), ("b", "a"), ("a", "a"), ("a", "c"), ("a", "d")]
    assert pair_moments(df, pairs).count() <= 5 * len(pairs)
    r = {row["pair_index"]: row["r"] for row in pair_correlations(df, pairs).collect()}
    known = [(a, b) for a, b, *_ in rows if b is not None]
    expected = statistics.correlation(*zip(*known))
    assert r[0] == pytest.approx(expected, abs=1e-9) and r[1] == pytest.approx(expected, abs=1e-9)
    assert r[2] == pytest.approx(1.0) and r[3] is None and r[4] is None
