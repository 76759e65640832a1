"""Exact Jaccard similarity of token sets that a task holds together.

Sets are sorted arrays of 64-bit token hashes.  A pair is alike when
``100 * common >= percent * united`` tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tidemark.llm.words import mix


def least_common(size, percent: int):
    """Tokens that a set must share with any set alike."""
    return -(-percent * size // 100)


def _pick(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of several runs, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class TokenSets:
    """Sets with their tokens renumbered, and an index of prefixes for each of several token orders.

    All orders put rare tokens first and differ in how they break ties.  Sets
    that are alike share a prefix token under every order, so only sets found by
    all of them are compared.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, orders: int) -> None:
        self.percent = percent
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        names, self.token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.owner = np.repeat(np.arange(len(sets)), self.size)
        self.marked = np.zeros(len(names), bool)
        length = self.size - least_common(self.size, percent) + 1
        self.prefixes = []
        for seed in range(orders):
            rank = np.empty(len(names), np.int64)
            rank[np.lexsort((mix(names ^ np.uint64(seed)), seen))] = np.arange(len(names))
            inside = np.lexsort((rank[self.token], self.owner))
            place = np.arange(len(inside)) - self.start[self.owner]
            chosen = place < length[self.owner]
            token, owner, place = self.token[inside][chosen], self.owner[chosen], place[chosen]
            common = seen[token] > 1  # a token of one set finds no other
            token, owner, place = token[common], owner[common], place[common]
            by_token = np.argsort(token, kind="stable")
            first = np.searchsorted(token[by_token], np.arange(len(names) + 1))
            own = np.searchsorted(owner, np.arange(len(sets) + 1))
            self.prefixes.append((token, place, owner[by_token], place[by_token], first, own))

    def alike(self, center: int, open_sets: np.ndarray) -> np.ndarray:
        """Of the sets marked open, those alike the given one."""
        found = open_sets.copy()
        found[center] = False
        size = self.size[center]
        # Length filter.
        found &= (100 * np.minimum(self.size, size) >= self.percent * np.maximum(self.size, size))
        for token, place, owners, places, first, own in self.prefixes:
            mine, at = token[own[center] : own[center + 1]], place[own[center] : own[center + 1]]
            counts = first[mine + 1] - first[mine]
            hits = _pick(first[mine], counts)
            other = owners[hits]
            # Positional filter: what follows a shared token bounds what else can be shared.
            most = 1 + np.minimum(size - np.repeat(at, counts) - 1, self.size[other] - places[hits] - 1) + np.minimum(
                np.repeat(at, counts), places[hits])
            enough = most * (100 + self.percent) >= self.percent * (size + self.size[other])
            near = np.zeros(len(found), bool)
            near[other[enough]] = True
            found &= near
        found = np.flatnonzero(found)
        if not len(found):
            return found
        mine = self.token[self.start[center] : self.start[center] + size]
        self.marked[mine] = True
        counts = self.size[found]
        common = np.add.reduceat(self.marked[self.token[_pick(self.start[found], counts)]].astype(np.int64), np.cumsum(counts) - counts)
        self.marked[mine] = False
        return found[common * (100 + self.percent) >= self.percent * (size + counts)]


def spanning_links(sets: list[np.ndarray], percent: int, orders: int = 3) -> Iterator[tuple[int, int]]:
    """Pairs of sets alike, just enough of them to connect all that similar pairs connect."""
    if len(sets) < 2:
        return
    index = TokenSets(sets, percent, orders)
    unreached = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not unreached[root]:
            continue
        unreached[root] = False
        waiting = [root]
        while waiting:
            center = waiting.pop()
            for other in index.alike(center, unreached).tolist():
                unreached[other] = False
                waiting.append(other)
                yield center, other


FIRST_CENTERS = 4


def later_matches(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are alike to one before them.

    Most are near copies of one of the first, so these are compared one by one.
    Only for what they leave is an index built.
    """
    matched = np.zeros(len(sets), bool)
    ahead = np.ones(len(sets), bool)
    index = None
    for center, own in enumerate(sets):
        ahead[center] = False
        if not ahead.any():
            break
        if center < FIRST_CENTERS:
            ordered = np.sort(own)
            found = [i for i in np.flatnonzero(ahead).tolist() if _alike(ordered, sets[i], percent)]
        else:
            index = index or TokenSets(sets, percent, 1)
            found = index.alike(center, ahead)
        matched[found] = True
        ahead[found] = False
        # A matched set can still be what a later one matches, so it stays a centre.
    return matched


def _alike(ordered: np.ndarray, other: np.ndarray, percent: int) -> bool:
    both = len(ordered) + len(other)
    if min(len(ordered), len(other)) * (100 + percent) < percent * both:
        return False
    at = np.minimum(np.searchsorted(ordered, other), len(ordered) - 1)
    return np.count_nonzero(ordered[at] == other) * (100 + percent) >= percent * both


SMALL_GROUP = 64


LONERS = 8
BLOCK_PAIRS = 1 << 17


def _connected(unreached: np.ndarray, passes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be alike, enough to connect all that such pairs connect.

    Few rows give all of their pairs.  Of more, whole families are reached from
    one row, until several rows have had no partner and few pairs are left.
    """
    loners = 0
    while len(unreached) ** 2 > BLOCK_PAIRS and loners < LONERS:
        reached, unreached = unreached[:1], unreached[1:]
        alone = True
        while len(reached) and len(unreached):
            further = []
            for block in np.array_split(reached, -(-len(reached) * len(unreached) // BLOCK_PAIRS)):
                near = passes(block[:, None], unreached[None, :])
                hit = near.any(axis=0)
                yield block[near.argmax(axis=0)[hit]], unreached[hit]
                further.append(unreached[hit])
                unreached = unreached[~hit]
                if not len(unreached):
                    break
            reached = np.concatenate(further)
            alone &= not len(reached)
        loners += alone
    step = max(1, BLOCK_PAIRS // max(1, len(unreached)))
    for at in range(0, len(unreached), step):
        block, later = unreached[at : at + step], unreached[at + 1 :]
        a, b = np.nonzero(passes(block[:, None], later[None, :]) & (np.arange(len(block))[:, None] <= np.arange(len(later))[None, :]))
        yield block[a], later[b]


def possible_pairs(token: np.ndarray, key: np.ndarray, passes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of keys that share a token and pass the filters, for rows sorted by token.

    ``passes`` tells for two arrays of row numbers, or a column and a row of them, which pairs may be alike.  Small
    groups give all such pairs, larger ones just enough to connect what the pairs connect.
    """
    begin = np.flatnonzero(np.r_[True, token[1:] != token[:-1]][: len(token)])
    count = np.diff(np.r_[begin, len(token)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    end = np.repeat(np.where(count <= SMALL_GROUP, begin + count, 0), count)
    at = np.flatnonzero(end > np.arange(len(token)) + 1)
    for step in range(1, SMALL_GROUP):
        at = at[at + step < end[at]]
        if not len(at):
            break
        passed = at[(key[at] != key[at + step]) & passes(at, at + step)]
        found.append((passed, passed + step))
    large = count > SMALL_GROUP
    for first, number in zip(begin[large].tolist(), count[large].tolist()):
        unreached = first + np.unique(key[first : first + number], return_index=True)[1]
        found.extend(_connected(unreached, passes))
    a, b = (key[np.concatenate(x)] for x in zip(*found))
    return np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)


def connecting_links(pairs: np.ndarray) -> np.ndarray:
    """Links that connect what the pairs connect: from each key to the smallest of its component."""
    names, code = np.unique(pairs, return_inverse=True)
    a, b = code.reshape(-1, 2).T
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    linked = np.flatnonzero(label != np.arange(len(names)))
    return np.stack([names[linked], names[label[linked]]], axis=1)
