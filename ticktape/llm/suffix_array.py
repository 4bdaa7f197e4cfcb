"""Linear suffix sorting by grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` in ascending order; a suffix comes before those it begins.

    Suffixes are grouped by their longest Lyndon prefix, from the highest group
    to the lowest. When a group's turn comes, each of its members extends the
    nearest suffix to its left that is still smaller: that one moves to a new
    group just above its old one. At the end, suffixes are emitted in ascending
    order; each one gives the next place in their group to those suffixes whose
    Lyndon prefix ends where it starts.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    _, first = np.unique(symbols, return_inverse=True)
    group = first.tolist()
    count = max(group) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above, length = list(range(-1, count - 1)), [*range(1, count), -1], [1] * count
    left = list(range(n))  # while i is smaller than the present group: i; later: where to look on
    order, ends = [], [0] * n
    g = count - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        if own:
            order.append((g, len(own)))
            size = length[g]
            for i in own:
                left[i] = i - 1
                ends[i] = i + size
            extended: dict[int, int] = {}
            for i in own:
                p = i - 1
                while p >= 0 and left[p] != p:
                    p = left[p]
                q = i
                while q >= 0 and left[q] != q and left[q] != p:
                    left[q], q = p, left[q]
                if p >= 0:
                    extended[p] = extended.get(p, 0) + 1
            moving = list(extended)
            times = 1
            while moving:
                new: dict[int, int] = {}
                for p in moving:
                    old = group[p]
                    to = new.get(old)
                    if to is None:
                        to = new[old] = len(members)
                        members.append([])
                        length.append(length[old] + size)
                        up = above[old]
                        below.append(old)
                        above.append(up)
                        above[old] = to
                        if up >= 0:
                            below[up] = to
                    group[p] = to
                    members[to].append(p)
                times += 1
                moving = [p for p in moving if extended[p] >= times]
        members[g] = own
        g = below[g]

    place, at = {}, n
    for g, size in order:
        at -= size
        place[g] = at
    waiting: list[list[int]] = [[] for _ in range(n + 1)]
    for i, e in enumerate(ends):
        waiting[e].append(i)
    out = [0] * n
    for i in waiting[n]:
        out[place[group[i]]] = i
        place[group[i]] += 1
    for k in range(n):
        for i in waiting[out[k]]:
            out[place[group[i]]] = i
            place[group[i]] += 1
    return np.array(out, np.int64)
