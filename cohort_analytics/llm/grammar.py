"""Re-Pair grammar compression of token ids, with random access to the original sequence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Pairs that are rarer aren't worth a rule, and a round that saves a smaller share of the symbols is the last.
LEAST_COUNT = 4
LEAST_SAVED = 0.01
#: Pairs are counted in a table of 2**TABLE_BITS places. Where two pairs meet, one waits for the next round's table.
TABLE_BITS = 18
SPREADS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Grammar(NamedTuple):
    """Symbols below ``first`` are ids, and symbol ``first + k`` stands for the pair ``rules[k]``.

    ``lengths[k]`` is the number of ids that rule k expands to.
    """

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replaces frequent pairs of neighbours by new symbols.

    A round replaces all pairs that are frequent at its start, each occurrence from left to
    right without overlaps, so the number of passes over the ids doesn't grow with the grammar.
    """
    symbols = ids.astype(np.uint32)
    first = following = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.int64)
    table = np.zeros(1 << TABLE_BITS, np.uint64)
    before, turn = np.inf, 0
    while len(symbols) > 1 and len(symbols) <= before * (1 - LEAST_SAVED):
        before = len(symbols)
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        place = (pairs * SPREADS[turn % len(SPREADS)] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        table[place] = pairs
        own = table[place] == pairs
        frequent = np.bincount(place[own], minlength=len(table)) >= LEAST_COUNT
        at = np.flatnonzero(frequent[place] & own)
        turn += 1
        # Of neighbouring occurrences, which overlap, take every other one.
        order = np.arange(len(at))
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = np.diff(at) > 1
        at = at[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
        taken = place[at]
        used = np.flatnonzero(np.bincount(taken, minlength=len(table)))
        numbers = np.zeros(len(table), np.uint32)
        numbers[used] = np.arange(following, following + len(used))
        sides = np.stack([table[used] >> np.uint64(32), table[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.concatenate((lengths, _lengths(sides, first, lengths).sum(axis=1)))
        rules.append(sides)
        following += len(used)
        symbols[at] = numbers[taken]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
    return Grammar(first, np.concatenate(rules), lengths, symbols)


def _lengths(symbols: np.ndarray, first: int, lengths: np.ndarray) -> np.ndarray:
    """The number of ids that each symbol stands for."""
    out = np.ones(symbols.shape, dtype=np.int64)
    ruled = symbols >= first
    out[ruled] = lengths[symbols[ruled].astype(np.int64) - first]
    return out


def _expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Replaces rules by their pairs until only ids are left."""
    while (ruled := symbols >= grammar.first).any():
        ends = np.cumsum(ruled + 1)
        out = np.repeat(symbols, ruled + 1)
        pairs = grammar.rules[symbols[ruled].astype(np.int64) - grammar.first]
        out[ends[ruled] - 2], out[ends[ruled] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def read_all(grammar: Grammar) -> np.ndarray:
    """The whole original sequence. Every rule is expanded once and then copied to its places."""
    first = grammar.first
    flat = _expand(np.arange(first, first + len(grammar.rules), dtype=np.uint32), grammar)
    flat = np.concatenate((np.arange(first, dtype=np.uint32), flat))
    sizes = np.concatenate((np.ones(first, np.int64), grammar.lengths))
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[grammar.symbols]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts[grammar.symbols] - ends + lengths, lengths) + np.arange(total)]


def read_ids(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of the original sequence; only the symbols that cover them are expanded."""
    ends = np.cumsum(_lengths(grammar.symbols, grammar.first, grammar.lengths))
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.uint32)
    low = int(np.searchsorted(ends, start, side="right"))
    high = int(np.searchsorted(ends, stop, side="left")) + 1
    skipped = start - (int(ends[low - 1]) if low else 0)
    return _expand(grammar.symbols[low:high], grammar)[skipped : skipped + stop - start]
