"""Suffix arrays by linear grouping: sort Lyndon prefixes, then suffixes.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken from
the largest down; for every member, the previous smaller suffix is found by
pointers, and its prefix grows by the member's. Afterwards every suffix is its
Lyndon prefix followed by a smaller suffix, so one pass from the smallest suffix
up places all of them. No names are assigned anew and nothing recurses.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in lexicographic order.

    ``text`` holds integers; a suffix that ends first sorts first.
    """
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    place = [0] * size
    group = [0] * size  # where the group of a suffix begins in ``order``
    length = [0] * size  # members of the group that begins here
    begin = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[begin]]:
            begin = at
        place[suffix], group[suffix] = at, begin
        length[begin] += 1

    smaller = [-1] * size  # the last suffix before this one in a smaller group

    def regroup(moving: list[int]) -> None:
        """Let members of one group follow it as a group of their own."""
        old = group[moving[0]]
        new = old + length[old] - len(moving)
        if new == old:
            return
        length[old] -= len(moving)
        length[new] = len(moving)
        at = new
        staying = [order[x] for x in range(new, new + len(moving))]
        chosen = set(moving)
        free = [place[m] for m in moving if place[m] < new]
        for other in staying:
            if other not in chosen:
                spot = free.pop()
                order[spot], place[other] = other, spot
        for suffix in moving:
            order[at], place[suffix], group[suffix] = suffix, at, new
            at += 1

    end = size
    while end:
        begin = group[order[end - 1]]
        if end - begin == 1:
            suffix = order[begin]
            before = suffix - 1
            while before >= 0 and group[before] >= begin:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                old = group[before]
                count = length[old]
                if count > 1:
                    new = old + count - 1
                    other, spot = order[new], place[before]
                    order[spot], place[other] = other, spot
                    order[new], place[before], group[before] = before, new, new
                    length[old], length[new] = count - 1, 1
        else:
            members = sorted(order[begin:end])
            for suffix in members:
                before = suffix - 1
                while before >= 0 and group[before] >= begin:
                    before = smaller[before]
                smaller[suffix] = before
            grown: dict[tuple[int, int], list[int]] = {}
            for before, times in Counter(map(smaller.__getitem__, members)).items():
                if before >= 0:
                    grown.setdefault((times, group[before]), []).append(before)
            for key in sorted(grown, reverse=True):
                regroup(grown[key])
        end = begin

    placed = [-1] * size
    free = list(range(size))  # the next place in the group that begins here
    done = bytearray(size)
    for at in range(-1, size):
        suffix = (size if at < 0 else placed[at]) - 1
        while suffix >= 0 and not done[suffix]:
            begin = group[suffix]
            placed[free[begin]] = suffix
            free[begin] += 1
            done[suffix] = 1
            suffix = smaller[suffix]
    return placed
