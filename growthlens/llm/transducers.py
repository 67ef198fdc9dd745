"""Weighted acyclic automata that map phrases of a fixed number of words to counts.

Words are 64-bit labels.  An automaton reads one label per level; the arcs of the last
level carry the counts, those before lead to states.  States with equal arcs are stored
once, so phrases with a common beginning or a common end share their arcs.
"""

from __future__ import annotations

import pickle

import numpy as np

from growthlens.llm.arrays import BASE, mixed


def summed(words: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases in the order of their labels, with their counts added up.  words: one array per word of the phrase."""
    order = np.lexsort(words[::-1])
    words = [w[order] for w in words]
    first = np.flatnonzero(_changes(words))
    return [w[first] for w in words], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _changes(words: list[np.ndarray]) -> np.ndarray:
    """Whether each phrase differs from the one before it."""
    new = np.ones(len(words[0]), bool)
    if len(new):
        new[1:] = False
        for w in words:
            new[1:] |= w[1:] != w[:-1]
    return new


def _small(x: np.ndarray) -> np.ndarray:
    return x.astype(np.min_scalar_type(int(x.max()) if len(x) else 0))


def _shared(label: np.ndarray, value: np.ndarray, start: np.ndarray):
    """The arcs of distinct states, where each state's arcs begin, and which state every given one is.

    States with the same hash of their arcs are compared arc by arc.
    """
    size = np.diff(np.append(start, len(label)))
    sign = np.add.reduceat(mixed(label * np.uint64(BASE) + mixed(value.astype(np.uint64))), start) + size.astype(np.uint64)
    _, kept, state = np.unique(sign, return_index=True, return_inverse=True)
    twin = kept[state]
    same = size == size[twin]
    if same.all():
        other = np.arange(len(label)) + np.repeat(start[twin] - start, size)
        same = (label == label[other]) & (value == value[other])
    if not same.all():
        kept = state = np.arange(len(start))
    sizes = size[kept]
    offsets = np.append(0, np.cumsum(sizes))
    arcs = np.arange(offsets[-1]) + np.repeat(start[kept] - offsets[:-1], sizes)
    return label[arcs], value[arcs], offsets, state


class Transducer:
    """levels: per level the arcs' labels and values, and where each state's arcs begin (the first level has one state)."""

    def __init__(self, levels):
        self.levels = levels

    @classmethod
    def build(cls, words: list[np.ndarray], counts: np.ndarray) -> Transducer:
        """From distinct phrases in the order of their labels."""
        levels, label, value = [], words[-1], counts
        while len(words) > 1:
            words = words[:-1]
            first = np.flatnonzero(_changes(words))
            label, value, offsets, state = _shared(label, value, first) if len(first) else (label, value, np.zeros(1, int), first)
            levels.append((label, _small(value), _small(offsets)))
            words = [w[first] for w in words]
            label, value = words[-1], state
        levels.append((label, _small(value), np.array([0, len(label)])))
        return cls(levels[::-1])

    def phrases(self) -> tuple[list[np.ndarray], np.ndarray]:
        """All phrases in the order of their labels, and their counts."""
        words, state = [], np.zeros(1, np.int64)
        for label, value, offsets in self.levels:
            begin, size = offsets[state].astype(np.int64), np.diff(offsets.astype(np.int64))[state]
            arcs = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
            words = [np.repeat(w, size) for w in words] + [label[arcs]]
            state = value[arcs].astype(np.int64)
        return words, state

    def compose(self, words: list[np.ndarray]) -> np.ndarray:
        """The count of each asked phrase, 0 if it has none: all of them walk the automaton together, level by level."""
        state, alive = np.zeros(len(words[0]), np.int64), np.ones(len(words[0]), bool)
        for asked, (label, value, offsets) in zip(words, self.levels):
            if not len(label):
                return np.zeros(len(asked), np.int64)
            low, end = offsets[state].astype(np.int64), offsets[state + 1].astype(np.int64)
            high = end.copy()
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (label[np.minimum(middle, len(label) - 1)] < asked)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            at = np.minimum(low, len(label) - 1)
            alive &= (low < end) & (label[at] == asked)
            state = np.where(alive, value[at], 0).astype(np.int64)
        return np.where(alive, state, 0)

    @classmethod
    def union(cls, parts: list[Transducer], least: int = 1) -> Transducer:
        """All phrases of the parts with their counts summed, as far as they reach ``least``."""
        listed = [p.phrases() for p in parts]
        words, counts = summed([np.concatenate(w) for w in zip(*[w for w, _ in listed])], np.concatenate([c for _, c in listed]))
        kept = counts >= least
        return cls.build([w[kept] for w in words], counts[kept])

    def to_bytes(self) -> bytes:
        return pickle.dumps(self.levels, protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        return cls(pickle.loads(data))
