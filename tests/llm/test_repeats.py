"""Removal of repeated passages against a brute-force version that compares every window."""

import random
from collections import Counter

import numpy as np
import pytest

from cohort_analytics.llm import repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def expected(texts):
    data = [(text or "").encode() for text in texts]
    size = repeats.WINDOW
    counts = Counter(x[i : i + size] for x in data for i in range(len(x) - size + 1))
    out = []
    for x in data:
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - size + 1):
            if counts[x[i : i + size]] > 1:
                gone[i : i + size] = True
        spans = int(np.sum(gone[1:] < gone[:-1]))
        out.append((len(x), int(gone.sum()), spans, bytes(b for b, g in zip(x, gone[:-1], strict=True) if not g)))
    return out


def prose(rng, size):
    words = ["river", "mill", "corn", "spring", "flood", "wheel", "naïve", "日本", "stone", "bridge", "a", "of", "the"]
    return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(size))


def corpus():
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(0, 250)) for _ in range(40)]
    passages = [prose(rng, n) for n in (60, 70, 90, 300)]
    for k in range(60):
        parts = [prose(rng, rng.randint(0, 80)), rng.choice(passages), prose(rng, rng.randint(0, 80))]
        texts.append(" ".join(parts))
    exact = prose(rng, 200).encode()[: repeats.WINDOW + 1].decode(errors="ignore")
    texts += [exact[:400], exact[:400], exact[:399], "x" + exact[:399], exact[1:]]
    texts += [texts[3], texts[3], None, "", "short", "a" * 5000, "ab" * 700 + "c", "a" * 399, "lorem ipsum " * 300]
    twice = prose(rng, 80)
    texts += [twice + prose(rng, 30) + twice, passages[3][:500] + "!" + passages[3][500:]]
    return texts


@pytest.mark.parametrize(("block", "crowd", "piece"), [(16_384, 16_384, 1 << 20), (20, 5, 3000)])
def test_matches_every_window(spark, monkeypatch, block, crowd, piece):
    for name, value in {"CROWD": crowd, "BLOCK": block, "PIECE": piece}.items():
        monkeypatch.setattr(repeats, name, value)
    texts = corpus()
    frame = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], SCHEMA).repartition(4)
    rows = repeats.remove_repeats(frame, "doc_id", "text").collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert len(rows) == len(texts)
    for k, row in enumerate(expected(texts)):
        assert found[k] == row, k


def test_corpora_without_repeats(spark):
    for texts in ([], [None, "", "one text"]):
        frame = spark.createDataFrame([(None, text, None, None, None) for text in texts], SCHEMA)
        rows = repeats.remove_repeats(frame, "doc_id", "text").collect()
        assert sorted(bytes(r["kept"]) for r in rows) == sorted((t or "").encode() for t in texts)
