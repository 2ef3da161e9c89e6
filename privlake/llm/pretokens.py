"""Word-piece boundaries of byte-level BPE found by array scans, without regex.

The split pattern of the public rank files is a small automaton: contractions,
then runs of letters, of numbers or of other signs with one space before them,
then white space, whose last character stays with what follows.  Each character
is a transition function over the automaton's states.  Composing functions is
associative, so prefixes of a whole block are composed in parallel steps; the
state before a character tells whether a piece begins there."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import tiktoken

LETTER, NUMBER, OTHER, SPACE, JOINING, LONE, SHORT, LONG = range(8)
"""Kinds of characters: letters; numbers; other signs; white space that more
white space or the end follows; a last space; another last white space; an
apostrophe before s, t, m or d; one before re, ve or ll."""

CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)
"""States after a character: nothing to go on with; in a run of a kind; after a
space that joins what follows; letters of a contraction still to come."""

#: For each kind, the states that it continues and their next state, then the
#: state that it begins a piece with.
RULES = {
    LETTER: ({TWO_LEFT: ONE_LEFT, ONE_LEFT: CLOSED, IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS}, IN_LETTERS),
    NUMBER: ({IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS}, IN_NUMBERS),
    OTHER: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, IN_OTHERS),
    SPACE: ({IN_SPACE: IN_SPACE}, IN_SPACE),
    JOINING: ({}, AFTER_SPACE),
    LONE: ({}, CLOSED),
    SHORT: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, ONE_LEFT),
    LONG: ({IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}, TWO_LEFT),
}

#: Characters composed one after another, side by side for all such stretches.
_STRETCH = 32


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, by the Unicode
    tables of the tokeniser library itself."""
    octets = {bytes([i]): i for i in range(256)}
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], np.uint32)
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        picked = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=octets, special_tokens={})
        members = picked.decode(picked.encode_ordinary(everything))
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


@dataclass(frozen=True)
class Splitter:
    """Tables that find piece boundaries, built once and sent to the tasks: the
    class of every code point; the transition functions that compositions can
    give, as rows of next states; the number of each composition; the numbers of
    the kinds' own functions, within a text and as its first character; and the
    states in which a kind begins a piece."""

    classes: np.ndarray
    act: np.ndarray
    compose: np.ndarray
    own: np.ndarray
    begins: np.ndarray

    def states(self, functions: np.ndarray) -> np.ndarray:
        """The state after each character, from CLOSED."""
        n = len(functions)
        stretches = -(-n // _STRETCH)
        prefix = np.zeros(stretches * _STRETCH, np.uint8)
        prefix[:n] = functions
        prefix = np.ascontiguousarray(prefix.reshape(stretches, _STRETCH).T)
        for i in range(1, _STRETCH):
            prefix[i] = self.compose[prefix[i - 1].astype(np.intp) * len(self.act) + prefix[i]]
        before = np.zeros(stretches, np.intp)
        if stretches > 1:
            before[1:] = self.states(prefix[-1, :-1])
        return self.act.ravel()[prefix.astype(np.intp) * 8 + before].T.ravel()[:n]

    def piece_starts(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin in code points of consecutive texts; ``offsets``
        are the texts' edges."""
        n = len(points)
        if not n:
            return np.zeros(0, np.int64)
        first = np.zeros(n + 1, np.bool_)
        first[offsets] = True
        kinds = self.classes[points]
        white = kinds == SPACE
        last = white & ~first[1:] & ~np.append(white[1:], True)
        kinds[last] = np.where(points[last] == 32, JOINING, LONE)
        marks = np.flatnonzero(points == 39)
        if len(marks):
            padded = np.append(points, [0, 0])
            one, two = padded[marks + 1], padded[marks + 2]
            within = ~first[marks + 1]
            short = within & np.isin(one, [ord(c) for c in "stmd"])
            pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
            long = within & ~first[np.minimum(marks + 2, n)] & np.any([(one == a) & (two == b) for a, b in pairs], axis=0)
            kinds[marks[short]] = SHORT
            kinds[marks[long]] = LONG
        first = first[:-1]
        states = self.states(self.own.ravel()[first.astype(np.intp) * 8 + kinds])
        before = np.append(np.uint8(CLOSED), states[:-1]).astype(np.intp)
        return np.flatnonzero(first | self.begins.ravel()[kinds.astype(np.intp) * 8 + before])


def build_splitter() -> Splitter:
    """The tables of the split pattern."""
    step = np.array([[RULES[kind][0].get(state, RULES[kind][1]) for state in range(8)] for kind in range(8)])
    begins = np.array([[state not in RULES[kind][0] for state in range(8)] for kind in range(8)])
    known = {tuple(range(8)): 0}
    own = [[known.setdefault(tuple(f), len(known)) for f in part]
           for part in (step, np.repeat(step[:, :1], 8, axis=1))]
    products: dict[tuple[int, int], int] = {}
    while len(products) < len(known) ** 2:
        rows = list(known)
        for a, first in enumerate(rows):
            for b, then in enumerate(rows):
                if (a, b) not in products:
                    products[a, b] = known.setdefault(tuple(then[s] for s in first), len(known))
    compose = np.array([products[a, b] for a in range(len(known)) for b in range(len(known))], np.uint8)
    return Splitter(character_classes(), np.array(list(known), np.uint8), compose, np.array(own, np.uint8), begins)
