"""Fast, exact encoding of whole texts with a public word-level BPE vocabulary."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Bounds on what a worker holds: words with their ids, and bytes of text encoded at once (or one longer text).
CACHED_WORDS = 800_000
TEXT_BYTES = 8 << 20
LAST_LATIN_1 = "ÿ"
#: Letters that may combine or change with their neighbours, and what may spell a special token.
DELICATE = r"<\||[^\x00-\xff]"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_symbols() -> dict[int, str]:
    """Byte-level BPE writes bytes as printable characters: themselves, or the next free one from 256 on."""
    table, free = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            table[byte] = chr(byte)
        else:
            table[byte] = chr(free)
            free += 1
    return table


class WordIds(dict):
    """Little-endian unsigned 32-bit ids by word, filled as words are met; at most CACHED_WORDS are kept.

    The vocabulary lower-cases texts, splits them at white space and between letters and
    signs, and never merges across a split. A text's ids are therefore those of its words in
    turn. Words of letters go straight to the BPE model, signs that close a word are looked
    up apart, and all other words go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = _byte_symbols()
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = self.packed
        if word.isalpha() and word.islower() and (word.isascii() or max(word) <= LAST_LATIN_1):
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
            ids = b"".join([packed[token.id] for token in self.model.tokenize(shown)])
        elif (core := word.rstrip(string.punctuation)) != word and core.isalpha():
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = b"".join([packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encodes texts in runs of bounded size: all their ids in a row, and the number of ids of each text.

        A null text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # A cast slice keeps its first offset, which ascii_lower misreads. Joining arrays makes offsets start at 0.
        texts = pa.concat_arrays([texts, texts[:0]])
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + TEXT_BYTES, side="right")))
            yield self._encode_run(texts[start:stop])
            start = stop

    def _encode_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        delicate = pc.match_substring_regex(texts, DELICATE)
        texts = pc.if_else(delicate, texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        pieces = list(map(self.__getitem__, coded.dictionary.to_pylist()))
        ids = np.frombuffer(b"".join(pieces), "<u4")
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts = np.cumsum(sizes) - sizes
        places = coded.indices.to_numpy()
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        flat = ids[np.repeat(starts[places] - ends + lengths, lengths) + np.arange(total)]
        bounds = np.concatenate(([0], ends))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return flat, np.diff(bounds)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process and vocabulary."""
    return WordIds(path)
