"""Suffix arrays of many texts at once, sorted by groups of Lyndon prefixes.

Every suffix starts with a longest Lyndon word, which ends where the next smaller
suffix begins.  Suffixes with the same word form a group, and groups in the order
of their words are nearly the suffix array.

The first pass finds the groups.  It starts from single characters and takes the
groups in descending order.  When a group's turn comes its word is complete, and
it lengthens the words just before it: those of the nearest earlier suffixes that
lie in lower groups.  They move to groups of their own, right behind their old
ones.  The second pass runs through the array from the smallest suffix on; each
suffix places those whose word it follows at the front of what is free in their
group.  No suffix is renamed or compared.

One group is little work for numpy, so the texts go side by side: each step takes
the next group of every text.  Texts of similar length keep all of them busy.
"""

from __future__ import annotations

import numpy as np


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``: ``counts`` numbers from each start on."""
    ends = np.cumsum(counts)
    return np.arange(counts.sum()) + np.repeat(starts - ends + counts, counts)


def _lengthen(moved: np.ndarray, group: np.ndarray, count: np.ndarray, array: np.ndarray, place: np.ndarray, marked: np.ndarray) -> None:
    """Moves suffixes to new groups at the ends of those they are in."""
    moved = moved[np.argsort(group[moved], kind="stable")]
    old = group[moved]
    at = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
    number = np.diff(np.append(at, len(old)))
    old = old[at]
    count[old] -= number
    new = old + count[old]
    count[new] = number

    marked[moved] = True
    spots = _ranges(new, number)
    leave = spots[~marked[array[spots]]]  # held by suffixes that stay in the old group
    marked[moved] = False
    names = np.repeat(new, number)
    enter = moved[place[moved] < names]
    other, vacated = array[leave], place[enter]
    array[leave], place[enter] = enter, leave
    array[vacated], place[other] = other, vacated
    group[moved] = names


def suffix_arrays(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the starts of its suffixes in lexicographic order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", dtype=np.uint8)
    first = np.cumsum(sizes + 1) - sizes  # a mark stands before each text and after the last
    own = _ranges(first, sizes)
    group, count = np.full(len(data), -1), np.zeros(len(data), dtype=np.int64)  # a group is named by its first place
    array, place = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64)

    char = np.repeat(np.arange(len(texts)) << 8, sizes) | data[own]
    order = np.argsort(char, kind="stable")
    array[own] = own[order]
    place[array[own]] = own
    new = np.flatnonzero(np.append(True, np.diff(char[order]) != 0)) if len(own) else own
    number = np.diff(np.append(new, len(own)))
    count[own[new]] = number
    group[array[own]] = np.repeat(own[new], number)

    word = np.ones(len(data), dtype=np.int64)  # length of the Lyndon prefix so far
    before = np.arange(len(data)) - 1  # towards the nearest earlier suffix of a lower group
    times, turn, marked = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=bool)
    low, top = first, first + sizes  # the groups from `top` on are done
    while len(top := top[(live := top > low)]):
        low = low[live]
        name = group[array[top - 1]]
        now = array[_ranges(name, top - name)]
        top, todo = name, now
        while len(todo):
            todo = todo[group[before[todo]] >= group[todo]]
            before[todo] = before[before[todo]]
        real = group[before[now]] >= 0
        earlier, length = before[now[real]], word[now[real]]
        np.add.at(times, earlier, 1)
        np.add.at(word, earlier, length)
        turn[earlier] = np.arange(len(earlier))
        earlier = earlier[turn[earlier] == np.arange(len(earlier))]  # each once
        repeats = times[earlier]
        times[earlier] = 0
        for n in np.unique(repeats)[::-1]:  # more repeats of a word make a larger one
            _lengthen(earlier[repeats == n], group, count, array, place, marked)

    ends = own + word[own]
    follows = own[np.argsort(ends, kind="stable")]  # suffixes by where their word ends
    number = np.bincount(ends, minlength=len(data))
    begin, free = np.cumsum(number) - number, np.arange(len(data))
    after, live = first + sizes, np.arange(len(texts))  # the empty suffix comes first
    for step in range(int(sizes.max(initial=0))):
        now = follows[_ranges(begin[after], number[after])]
        name = group[now]
        array[free[name]] = now
        free[name] += 1
        live = live[sizes[live] > step]
        after = array[first[live] + step]
    return [array[a : a + n] - a for a, n in zip(first, sizes)]
