"""Alignment of two tokenizers against whole-text encoding and plain counting."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohort_analytics.llm import alignment
from cohort_analytics.llm.tokens import _byte_symbols

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "  two  spaces \n\n\t and tabs\t\tx ",
    "carriage\r\nreturn;\r\n}\r\r x",
    "no-break\xa0 space\x1c b\x85 c　  d  ",
    "a <|endoftext|> b <s></s> <unk>",
    "already ▁ marked",
    "Ünïcode, 日本語 🙂🙂 ﬁne é Ａ I'll don't we're 1234567 ###!!",
    "the same words the same words",
    "the same words the same words",
    "long" * 400,
    "\x00 \x01 nul",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]


def expected(texts, paths):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    symbols = {symbol: byte for byte, symbol in _byte_symbols().items()}

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    docs = []
    for text in texts:
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text) if text else []:
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in (a, b)):
            docs.append(((0, 0, 0, 0, ""), []))
            continue
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, u, v in b if s < v and u < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)))
            start = end
        docs.append(((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()), links))
    counts = Counter(pair for _, links in docs for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(*facts, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)) for facts, links in docs]


@pytest.mark.parametrize("run_links", [4_000_000, 50])
def test_matches_whole_text_encoding(spark, paths, monkeypatch, run_links):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    rng = random.Random(run_links)
    words = "alpha beta, gamma. Delta-epsilon 42 naïve (zeta) \n \t  \r\n x_y http://a.b/c?d=e".split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    frame = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    rows = alignment.align_texts(frame, "doc_id", "text", *paths).collect()
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"], r["n_best"], r["count_sum"]) for r in rows}
    assert len(rows) == len(texts)
    for k, row in enumerate(expected(texts, paths)):
        assert found[k] == row, texts[k]


def test_corpora_without_tokens(spark, paths):
    for texts in ([], [None, ""]):
        frame = spark.createDataFrame([(None, text, None, None, None) for text in texts], SCHEMA)
        rows = alignment.align_texts(frame, "doc_id", "text", *paths).collect()
        assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, "", 0, 0)] * len(texts)
