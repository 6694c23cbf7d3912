"""Spelling groups against a brute-force version that compares all words letter by letter."""

import random
import re
import zlib
from collections import Counter

import pytest

from cohort_analytics.llm import spelling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def edits(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(docs):
    counts = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{key}:{word}".encode())
            if mark % 97 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if edits(word, w) == 1]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return {word: tuple(row) for word, row in rows.items()}


def grouped(frame):
    rows = frame.collect()
    found = {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"], r["root"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_one_edit_apart():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choices("aé", k=rng.randint(0, 5))) for _ in range(2))
        assert spelling.one_edit_apart(a, b) == (edits(a, b) == 1)


@pytest.mark.parametrize("tile", [1024, 4])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(tile)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(4, 8))) for _ in range(60)]

    def typo(word):
        at = rng.randrange(len(word))
        return rng.choice([word, word, word, word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])

    docs = [(k, " ".join(typo(rng.choice(stems[: 1 + k % 60])).title() for _ in range(rng.randint(0, 300)))) for k in range(120)]
    docs += [(900, None), (901, ""), (902, "ÀÉÎÕÜ àéîõü ×÷×÷× 12 straße, Straße STRASSE"), (903, docs[5][1]), (904, "letters " * 5000)]
    frame = spark.createDataFrame([(*d, None, None, None) for d in docs], SCHEMA).repartition(5)
    found = grouped(spelling.group_spellings(spelling.count_words(frame, "doc_id", "text")))
    assert found == expected(docs)
    assert sum(r[0] is not None for r in found.values()) > 20


def test_empty_corpus(spark):
    counted = spelling.count_words(spark.createDataFrame([], SCHEMA), "doc_id", "text")
    assert spelling.group_spellings(counted).collect() == []
