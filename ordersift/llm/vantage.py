"""Finding all close pairs of 64-bit fingerprints with vantage-point trees, in numpy.

A node holds a vantage fingerprint and a radius.  Fingerprints within the radius go to the inner
child, the others to the outer one.  By the triangle inequality two fingerprints at most ``reach``
bits apart differ by at most ``reach`` in their distance to the vantage, so a pair can be torn
apart only if its inner half lies within ``reach`` of the radius.  Those inner fingerprints are
handed to the outer child too, and every close pair then meets in some leaf.

Distances between unrelated fingerprints hardly vary, so such overlaps alone would copy ever more
fingerprints as their number grows.  Therefore a tree first measures distances on one segment of
the bits.  Of ``reach + 1`` segments, two close fingerprints agree in at least one; in the tree of
that segment their distances to every vantage are equal, and nothing needs to overlap.  Only
fingerprints that the segment can't tell apart are split by all bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)


def segments(reach: int) -> list[np.uint64]:
    """``reach + 1`` masks of neighbouring bits that share out all 64."""
    edges = [64 * i // (reach + 1) for i in range(reach + 2)]
    return [np.uint64((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:], strict=False)]


def distances(values: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ vantage) & mask).astype(int)


def split(values: np.ndarray, rng: np.random.Generator, mask: np.uint64, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage and radius, out of a few tried, that leave the smallest larger child; None if none helps."""
    best, found = 0.9 * len(values), None
    sample = values if len(values) <= 4096 else rng.choice(values, 4096)
    for vantage in rng.choice(values, 4):
        within = np.cumsum(np.bincount(distances(sample, vantage, mask), minlength=65)) * (len(values) / len(sample))
        outer = len(values) - np.concatenate([np.zeros(reach), within])[:65]
        larger = np.maximum(within, outer)
        radius = int(larger.argmin())
        if larger[radius] < best:
            best, found = larger[radius], (vantage, radius)
    return found


@dataclass
class Tree:
    """``inner`` and ``outer`` hold the children of each node; a leaf ``k`` is ``-k - 1``.

    A node measures the bits of its ``mask`` and hands on what lies within its ``overlap``.
    """

    vantage: np.ndarray
    mask: np.ndarray
    radius: np.ndarray
    overlap: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def route(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(leaf, position in ``values``) for every leaf that a value has to visit."""
        leaves, positions = [], []
        waiting = [(0 if len(self.vantage) else -1, np.arange(len(values)))]
        while waiting:
            node, at = waiting.pop()
            if node < 0:
                leaves.append(np.full(len(at), -node - 1))
                positions.append(at)
            elif len(at):
                away = distances(values[at], self.vantage[node], self.mask[node])
                waiting.append((self.inner[node], at[away <= self.radius[node]]))
                waiting.append((self.outer[node], at[away > self.radius[node] - self.overlap[node]]))
        return np.concatenate(leaves), np.concatenate(positions)


def grow(sample: np.ndarray, leaf_size: int, reach: int, segment: np.uint64, seed: int = 0) -> Tree:
    """A tree over ``sample`` whose leaves get at most about ``leaf_size`` of it.

    Fingerprints at most ``reach`` bits apart that agree in ``segment`` share a leaf.
    """
    rng, nodes, leaves = np.random.default_rng(seed), [], 0
    waiting = [(None, 0, np.unique(sample))]
    while waiting:
        parent, side, values = waiting.pop()
        cut = None
        for mask, overlap in ((segment, 0), (ALL_BITS, reach)) if len(values) > leaf_size else ():
            if cut := split(values, rng, mask, overlap):
                break
        if cut:
            here = len(nodes)
            nodes.append([cut[0], mask, cut[1], overlap, 0, 0])
            away = distances(values, cut[0], mask)
            waiting += [(here, 4, values[away <= cut[1]]), (here, 5, values[away > cut[1] - overlap])]
        else:
            leaves += 1
            here = -leaves
        if parent is not None:
            nodes[parent][side] = here
    columns = list(zip(*nodes, strict=True)) or [()] * 6
    return Tree(*[np.array(c, np.uint64) for c in columns[:2]], *[np.array(c, np.int64) for c in columns[2:]])


def _leaf_links(values: np.ndarray, reach: int) -> list[np.ndarray]:
    """Links that connect whatever is connected in a leaf: each reached value to the one that reached it."""
    touched = np.zeros(len(values), bool)
    rows = max(1, (1 << 20) // len(values))
    for start in range(0, len(values), rows):
        near = np.bitwise_count(values[start : start + rows, None] ^ values[None, :]) <= reach
        touched[start : start + rows] = near.sum(axis=1) > 1
    rest, links = values[touched], []
    while len(rest):
        open_ends, rest = [rest[0]], rest[1:]
        while open_ends and len(rest):
            value = open_ends.pop()
            near = np.bitwise_count(rest ^ value) <= reach
            if near.any():
                links.append(np.stack([np.full(near.sum(), value), rest[near]]))
                open_ends.extend(rest[near])
                rest = rest[~near]
    return links


def links(values: np.ndarray, reach: int, segment: np.uint64, leaf_size: int = 400, seed: int = 0) -> np.ndarray:
    """Pairs (2 x n) at most ``reach`` bits apart that connect all such pairs of distinct ``values`` which agree in ``segment``.

    Their number is linear in the values, however dense a cluster is.
    """
    tree = grow(values, leaf_size, reach, segment, seed)
    leaves, positions = tree.route(values)
    order = np.argsort(leaves, kind="stable")
    found = []
    for own in np.split(values[positions[order]], np.flatnonzero(np.diff(leaves[order])) + 1):
        if len(own) > 1:
            found += _leaf_links(own, reach)
    return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.uint64)
