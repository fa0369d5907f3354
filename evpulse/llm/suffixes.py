"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

A suffix is *small* if it sorts before the one that starts a byte later, else large. A small suffix after a large one is
leftmost-smaller. Once these are in order, one pass over the 256 first bytes places all large suffixes and a second one all
small suffixes, so the work grows linearly with the text.
"""

from __future__ import annotations

import numpy as np

CODES = 256


def words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place, as one number; ``text`` must go on for eight bytes after the last place."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)[at]).view("<u8")[:, 0]


def dealt(rows: np.ndarray, codes: np.ndarray) -> dict[int, np.ndarray]:
    """``rows`` by their code, in unchanged order."""
    counts = np.bincount(codes, minlength=CODES)
    ends, rows = np.cumsum(counts), rows[np.argsort(codes, kind="stable")]
    return {c: rows[ends[c] - counts[c] : ends[c]] for c in np.flatnonzero(counts).tolist()}


def one_side(text: np.ndarray, others: dict[int, np.ndarray], first: np.ndarray, up: bool) -> list[np.ndarray]:
    """Places all large suffixes (``up``) or all small ones, for each first byte in the order in which they are met.

    ``others`` holds the suffixes of the other kind. A suffix is placed when the one a byte later is met.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(CODES)]
    if len(first):
        waiting[text[first[0]]].append(first)
    none, out = first[:0], [first] * CODES
    for code in range(CODES) if up else range(CODES - 1, -1, -1):
        found = [wave := np.concatenate(waiting[code]) if waiting[code] else none]
        while len(wave):  # suffixes of one repeated byte place each other
            wave = wave[wave > 0] - 1
            found.append(wave := wave[text[wave] == code])
        out[code] = np.concatenate(found)
        met = np.concatenate([out[code], others[code]]) if code in others else out[code]
        before = met[met > 0] - 1
        codes = text[before]
        fits = codes > code if up else codes < code
        for c, rows in dealt(before[fits], codes[fits]).items():
            waiting[c].append(rows)
    return out


def induced(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes, given the leftmost-smaller ones in order."""
    large = one_side(text, dealt(leftmost, text[leftmost]), np.array([len(text) - 1], np.int32), True)
    small = one_side(text, {c: rows[::-1] for c, rows in enumerate(large)}, leftmost[:0], False)
    return np.concatenate([x for a, b in zip(large, small) for x in (a, b[::-1])])


def names_in_order(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each leftmost-smaller place, in text order, the rank of the string up to the next one; equal strings share it."""
    number = np.empty(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    lengths = np.diff(np.append(leftmost, len(text) - 1)) + 1
    ranked = number[order]
    size, padded, new = lengths[ranked], np.append(text, np.zeros(8, np.uint8)), np.ones(len(order), bool)
    same, done = np.flatnonzero(size[1:] == size[:-1]) + 1, 0
    while len(same):
        unused = 8 * (8 - np.minimum(size[same] - done, 8)).astype(np.uint64)
        equal = (words(padded, order[same] + done) ^ words(padded, order[same - 1] + done)) << unused == 0
        done += 8
        new[same[equal & (size[same] <= done)]] = False
        same = same[equal & (size[same] > done)]
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.cumsum(new) - 1
    return names


def order_of_names(names: np.ndarray) -> np.ndarray:
    """Sorts the suffixes of a string of ranks: each round sorts what is still equal by twice as many ranks."""
    order = np.argsort(names, kind="stable")
    todo, keys, step = order, names[order], 0
    places, rank = np.arange(len(names)), np.empty(len(names) + 1, np.int64)
    rank[-1] = -1
    while len(todo):
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[todo] = np.maximum.accumulate(np.where(new, places, 0))
        order[places] = todo
        tied = ~new | ~np.append(new[1:], True)
        todo, places, step = todo[tied], places[tied], max(1, 2 * step)
        keys = (rank[todo] << 32) + rank[np.minimum(todo + step, len(names))] + 1
        again = np.argsort(keys, kind="stable")
        todo, keys = todo[again], keys[again]
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of ``text`` (uint8) in the order of the suffixes that start there."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    step = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), -1)
    decisive = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    small = step[decisive] > 0
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + np.int32(1)
    if len(leftmost):
        found = induced(text, leftmost)
        chosen = np.zeros(n, bool)
        chosen[leftmost] = True
        leftmost = leftmost[order_of_names(names_in_order(text, leftmost, found[chosen[found]]))]
    return induced(text, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each place, in text order, the place sorted before it and how many bytes their suffixes share.

    A place shares one byte less than the place before it, unless the bytes before the two suffixes differ. Only at those
    places are the texts compared. Numbers below ``least`` may come out as smaller ones, which is faster.
    """
    n = len(text)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(text, np.zeros(16, np.uint8))
    places = np.arange(n)
    fresh = (places == 0) | (before == 0) | (before == n)
    fresh[1:] |= text[:-1] != padded[before[1:] - 1]
    shared = np.zeros(n, np.int64)
    todo = np.flatnonzero(fresh & (before < n))
    if least >= 8:
        todo = todo[np.maximum(todo, before[todo]) + least <= n]
        todo = todo[words(padded, todo + least - 8) == words(padded, before[todo] + least - 8)]
    while len(todo):
        a, b = todo + shared[todo], before[todo] + shared[todo]
        differs = words(padded, a) ^ words(padded, b)
        low = differs & (~differs + np.uint64(1))
        equal = np.where(differs == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        left = n - np.maximum(a, b)
        shared[todo] += np.minimum(equal, left)
        todo = todo[(differs == 0) & (left > 8)]
    last = np.maximum.accumulate(np.where(fresh, places, 0))
    return before, np.maximum(shared[last] - (places - last), 0)
