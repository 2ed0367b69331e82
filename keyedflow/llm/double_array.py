"""Double-array tries over whole numbers, walked for many positions at once.

A state's children lie at ``base[state] + digit``, and ``check`` names the parent of
every slot, so a step is two array reads. A word's number is spelled as two digits:
children then lie close together and pack well, however large the alphabet is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class DoubleArray:
    """States are slots; 0 is the root, and also what a step without a child returns.

    Both arrays hold 32-bit numbers.
    """

    base: np.ndarray
    check: np.ndarray
    radix: int

    def _step(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        child = self.base[state] + digit
        return np.where(self.check[child] == state, child, 0)

    def step_word(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The state one word further on, or 0."""
        half = self._step(state, word // self.radix)
        out = np.zeros(len(state), np.int64)
        inner = half > 0
        out[inner] = self._step(half[inner], word[inner] % self.radix)
        return out


def _place(parent: np.ndarray, digit: np.ndarray, nodes: int, radix: int) -> np.ndarray:
    """A base for each node such that no two children share a slot; slot 0 stays free.

    ``parent`` is sorted. Nodes with many children go first and get ``radix`` slots of their
    own; smaller ones fill the gaps. They try random places, many at a time, and those that
    meet nobody stay; where that rarely works, the arrays grow.
    """
    rng = np.random.default_rng(0)
    children = np.bincount(parent, minlength=nodes)
    first = np.concatenate(([0], np.cumsum(children)))
    base = np.zeros(nodes, np.int64)
    taken = np.zeros(2 * radix + 2 * len(parent), bool)
    log_size = np.ceil(np.log2(np.maximum(children, 1)))

    def slots(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all children of ``chosen``, and whose child each is."""
        count = children[chosen]
        who = np.repeat(np.arange(len(chosen)), count)
        edge = np.arange(len(who)) + np.repeat(first[chosen] - np.cumsum(count) + count, count)
        return base[chosen][who] + digit[edge], who

    for log in np.unique(log_size[children > 0])[::-1]:
        waiting = np.flatnonzero((children > 0) & (log_size == log))
        most, low = int(2**log), 1
        if most * most > 2 * radix:
            base[waiting] = len(taken) + radix * np.arange(len(waiting))
            taken = np.append(taken, np.zeros(radix * len(waiting), bool))
            taken[slots(waiting)[0]] = True
            continue
        while len(waiting):
            trying = waiting[: max(1, (len(taken) - low) // (2 * most * most))]
            base[trying] = rng.integers(low, len(taken) - radix, len(trying))
            slot, who = slots(trying)
            _, place, sharing = np.unique(slot, return_inverse=True, return_counts=True)
            met = np.bincount(who[taken[slot] | (sharing[place] > 1)], minlength=len(trying)) > 0
            taken[slot[~met[who]]] = True
            waiting = np.concatenate((trying[met], waiting[len(trying) :]))
            if met.mean() > 0.9:
                low = len(taken)
                taken = np.append(taken, np.zeros(2 * radix + most * int(children[waiting].sum()), bool))
    return base


def build(phrases: np.ndarray, words: int) -> tuple[DoubleArray, np.ndarray]:
    """The trie of ``phrases``, rows of word numbers below ``words`` padded with -1, and each row's state."""
    radix = 1 << ((max(words - 1, 1).bit_length() + 1) // 2)
    node = np.zeros(len(phrases), np.int64)
    parents, digits, nodes = [], [], 1
    for column in phrases.T:
        for part in (column // radix, column % radix):
            there = np.flatnonzero(column >= 0)
            edges, place = np.unique(node[there] * radix + part[there], return_inverse=True)
            parents.append(edges // radix)
            digits.append(edges % radix)
            node[there] = nodes + place
            nodes += len(edges)
    parent, digit = np.concatenate(parents), np.concatenate(digits)
    # Nodes are numbered level by level, in the order of their edges, so parents are sorted.
    place = _place(parent, digit, nodes, radix)
    slot = np.concatenate(([0], place[parent] + digit))
    size = int(max(slot.max(), place.max())) + radix + 1
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    base[slot] = place
    check[slot[1:]] = slot[parent]
    return DoubleArray(base, check, radix), slot[node]
