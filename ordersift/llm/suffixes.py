"""Suffix arrays by induced sorting, and the longest common prefixes in text order.

The induction that fills the array walks through the buckets of first bytes; within a bucket all
entries that are known so far are extended at once, so the work is a few array operations per
bucket and turn.  Where pieces between leftmost-smaller positions repeat, the string of their ranks
is sorted in the same way first.  Such strings have almost as many buckets as entries, so there the
induction goes from entry to entry.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts after it; the end counts as smallest."""
    differs = np.append(text[1:] != text[:-1], True)
    rises = np.append(text[1:] > text[:-1], False)
    at = np.flatnonzero(differs)
    return np.repeat(rises[at], np.diff(at, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order all suffixes from ``starts``, the leftmost-smaller ones in the order they are to have."""
    counts = np.bincount(text, minlength=256)
    first = np.concatenate([[0], np.cumsum(counts)])
    order = np.full(len(text), -1, np.int32)
    given = np.split(starts, np.cumsum(np.bincount(text[starts], minlength=256))[:-1])
    front, back = first[:-1].copy(), first[1:].copy()

    def extend(entries: np.ndarray, kind: bool, ends: np.ndarray, way: int) -> None:
        before = entries[entries > 0] - 1
        before = before[smaller[before] == kind]
        chars = text[before]
        by_char = np.argsort(chars, kind="stable")
        sizes = np.bincount(chars, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        sorted_chars = chars[by_char]
        order[ends[sorted_chars] + way * rank - (way < 0)] = before[by_char]
        ends += way * sizes

    order[front[text[-1]]] = len(text) - 1
    front[text[-1]] += 1
    for char in np.flatnonzero(counts):
        done = first[char]
        while done < front[char]:
            fresh, done = order[done : front[char]], front[char]
            extend(fresh, False, front, 1)
        extend(given[char], False, front, 1)
    for char in np.flatnonzero(counts)[::-1]:
        done = first[char + 1]
        while done > back[char]:
            fresh, done = order[back[char] : done][::-1], back[char]
            extend(fresh, True, back, -1)
        extend(order[first[char] : front[char]][::-1], True, back, -1)
    return order


def _induce_ranks(ranks: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The same as ``_induce`` for a string of whole numbers of any size."""
    text, rising = ranks.tolist(), smaller.tolist()
    ends = np.cumsum(np.bincount(ranks))
    order = [-1] * len(text)
    back = ends.tolist()
    for at in reversed(starts.tolist()):
        back[text[at]] -= 1
        order[back[text[at]]] = at
    front = [0, *ends.tolist()]
    order[front[text[-1]]] = len(text) - 1
    front[text[-1]] += 1
    for place in range(len(text)):
        before = order[place] - 1
        if before >= 0 and not rising[before]:
            order[front[text[before]]] = before
            front[text[before]] += 1
    back = ends.tolist()
    for place in range(len(text) - 1, -1, -1):
        before = order[place] - 1
        if before >= 0 and rising[before]:
            back[text[before]] -= 1
            order[back[text[before]]] = before
    return np.array(order, np.int32)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, in order, of a byte array or a string of ranks."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    induce = _induce if text.dtype == np.uint8 else _induce_ranks
    smaller = _smaller_than_next(text)
    starts = np.flatnonzero(smaller & np.concatenate([[False], ~smaller[:-1]])).astype(np.int32)
    if len(starts) < 2:
        return induce(text, smaller, starts)
    # Sort the pieces between leftmost-smaller positions, and name them by their rank.
    by_char = starts[np.argsort(text[starts], kind="stable")]
    rough = induce(text, smaller, by_char)
    leftmost = np.zeros(len(text), bool)
    leftmost[starts] = True
    pieces = rough[leftmost[rough]]
    length = np.zeros(len(text), np.int32)
    length[starts] = np.append(np.diff(starts) + 1, len(text) - starts[-1] + 1)
    same = length[pieces[1:]] == length[pieces[:-1]]
    same &= common_prefixes(text, pieces[1:], pieces[:-1], length[pieces[1:]]) >= length[pieces[1:]]
    if same.any():
        names = np.zeros(len(text), np.int64)
        names[pieces] = np.concatenate([[0], np.cumsum(~same)])
        pieces = starts[suffix_array(names[starts])]
    return induce(text, smaller, pieces)


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, compared in widening steps up to ``most``."""
    found = np.zeros(len(a), np.int32)
    open_pairs, width = np.arange(len(a)), 8
    while len(open_pairs):
        steps = np.arange(width, dtype=np.int32)
        going = []
        for part in np.array_split(open_pairs, 1 + len(open_pairs) * width // (1 << 22)):
            x, y = a[part] + found[part], b[part] + found[part]
            left = (x[:, None] + steps), (y[:, None] + steps)
            inside = np.maximum(left[0], left[1]) < len(text)
            equal = inside & (text.take(left[0], mode="clip") == text.take(left[1], mode="clip"))
            run = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            found[part] += run
            going.append(part[(run == width) & (True if most is None else found[part] < most[part])])
        open_pairs, width = np.concatenate(going), min(2 * width, 256)
    return found


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each text position, the common prefix with the suffix just before it in the order.

    Where both are preceded by the same byte, the value is one less than at the position before.
    Only the others are compared.
    """
    before = np.empty(len(text), np.int32)
    before[order[1:]], before[order[0]] = order[:-1], -1
    at = np.arange(len(text), dtype=np.int32)
    fresh = (at == 0) | (before <= 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    starts = np.flatnonzero(fresh).astype(np.int32)
    values = np.zeros(len(starts), np.int32)
    real = before[starts] >= 0
    values[real] = common_prefixes(text, starts[real], before[starts[real]])
    own = np.cumsum(fresh) - 1
    return values[own] - (at - starts[own])


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True where the ``length`` bytes from a position on also start at another position."""
    order = suffix_array(text)
    prefixes = permuted_prefixes(text, order)
    long = prefixes >= length
    found = long.copy()
    found[order[:-1]] |= long[order[1:]]
    return found
