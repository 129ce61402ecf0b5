"""Compile templates into word-level automata (NFAs) and match them from many start positions at once.

In a template, ``[...]`` is optional, ``(a|b)`` is an alternation, and ``{name 1-8}`` matches any one to eight
words. Everything else is required literal text, matched ignoring case and ASCII punctuation.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.words import PUNCTUATION_TABLE, Words, split_words

TEMPLATE_TOKEN_PATTERN = re.compile(
    r"\{[a-z ]+ (\d+)-(\d+)\}|([][(){}|])|([^][(){}|]+)"
)
CLOSING_BRACKETS = {"(": ")", "[": "]"}

ANY_WORD, NO_WORD = "any", "none"


class Automaton(NamedTuple):
    """An acyclic NFA with (target, label) edges per state. The first state is initial and the last is accepting."""

    edges: list[list[tuple[int, int | str]]]
    first_words: list[int]

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching word ranges in order, excluding any contained in another match.

        Edges only point to later states, so a single visit to each state advances every partial match reaching it.
        A partial match packs its start index into the high 32 bits and its next word index into the low 32 bits.
        """
        starts = np.flatnonzero(
            np.logical_or.reduce(
                [words.hashes == word_hash for word_hash in self.first_words]
            )
        )
        pending = defaultdict(list, {0: [starts << 32 | starts]})
        accept_state = len(self.edges) - 1
        while pending and (state := min(pending)) < accept_state:
            active = (
                np.unique(np.concatenate(batches))
                if len(batches := pending.pop(state)) > 1
                else batches[0]
            )
            in_bounds = active[
                active & 0xFFFFFFFF < words.offsets[words.text[active >> 32] + 1]
            ]
            for target, label in self.edges[state]:
                if label == NO_WORD:
                    advanced = active
                elif label == ANY_WORD:
                    advanced = in_bounds + 1
                else:
                    advanced = (
                        in_bounds[words.hashes[in_bounds & 0xFFFFFFFF] == label] + 1
                    )
                if len(advanced):
                    pending[target].append(advanced)
        accepted = np.concatenate([starts[:0], *pending[accept_state]])
        start = accepted >> 32
        stop = accepted & 0xFFFFFFFF
        order = np.lexsort((-stop, start))
        outermost = order[np.diff(np.maximum.accumulate(stop[order]), prepend=0) > 0]
        return start[outermost], stop[outermost]


def compile_template(template: str) -> Automaton:
    """Compile a template into an automaton. The template must begin with literal text."""
    edges: list[list[tuple[int, int | str]]] = [[]]

    def add_state(sources: list[int], label: int | str) -> int:
        for source in sources:
            edges[source].append((len(edges), label))
        edges.append([])
        return len(edges) - 1

    state, open_groups = 0, []
    for min_words, max_words, delimiter, literal in TEMPLATE_TOKEN_PATTERN.findall(
        template
    ):
        if literal:
            for word_hash in split_words(
                [literal.encode()], PUNCTUATION_TABLE
            ).hashes.tolist():
                state = add_state([state], word_hash)
        elif max_words:
            wildcard_states = [state]
            for _ in range(int(max_words)):
                wildcard_states.append(add_state(wildcard_states[-1:], ANY_WORD))
            state = add_state(wildcard_states[int(min_words) :], NO_WORD)
        elif delimiter in CLOSING_BRACKETS:
            open_groups.append(
                (
                    CLOSING_BRACKETS[delimiter],
                    state,
                    [state] if delimiter == "[" else [],
                )
            )
        elif open_groups and delimiter in ("|", open_groups[-1][0]):
            _, entry_state, exit_states = (
                open_groups[-1] if delimiter == "|" else open_groups.pop()
            )
            exit_states.append(state)
            state = entry_state if delimiter == "|" else add_state(exit_states, NO_WORD)
        else:
            raise ValueError(f"stray {delimiter!r} in the template {template!r}")
    first_words = _first_set(edges, 0)
    if open_groups or first_words & {ANY_WORD, NO_WORD}:
        raise ValueError(
            f"the template {template!r} must close its regions and begin with wording"
        )
    return Automaton(edges, sorted(first_words))


def _first_set(edges: list, state: int) -> set[int | str]:
    """Return a state's FIRST set, which includes ``NO_WORD`` if epsilon edges alone reach the accepting state."""
    label_sets = (
        _first_set(edges, target) if label == NO_WORD else {label}
        for target, label in edges[state]
    )
    return set().union(*label_sets) or {NO_WORD}
