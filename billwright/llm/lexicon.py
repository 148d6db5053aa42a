"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.batches import texts_to_bytes, lengths_to_offsets

MAX_EDITS = 2
# Each automaton state vector is 32 bits: one for the start state and one per character of the word.
MAX_TERM_LETTERS = 31 - MAX_EDITS
_MAX_MASK_CELLS = 2**22


@dataclass
class _Node:
    """Trie node. ``edits`` is the maximum edit distance allowed by any term at or below it."""

    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0


class Lexicon:
    """A trie of terms, each with its own maximum edit distance (tolerance).

    Each query word is a bit-parallel Levenshtein automaton (Wu and Manber, 1992): bit ``i`` of state vector
    ``e`` is set when the characters consumed so far are within ``e`` edits of the word's first ``i`` characters.
    All automata traverse the trie together, and each is pruned from a branch once it has no active states.

    Terms longer than `MAX_TERM_LETTERS` do not fit in the automata and use an exact-match lookup instead.
    """

    def __init__(self, tolerances: Mapping[str, int]):
        if any(
            not term or edits > MAX_EDITS * (len(term) <= MAX_TERM_LETTERS)
            for term, edits in tolerances.items()
        ):
            raise ValueError(
                f"Terms of 1 to {MAX_TERM_LETTERS} letters may tolerate {MAX_EDITS} edits, others none."
            )
        self.terms = list(tolerances)
        self.tolerances = list(tolerances.values())
        char_to_id = {
            char: char_id
            for char_id, char in enumerate(sorted(set("".join(self.terms))))
        }
        self._alphabet = pa.array(map(ord, char_to_id), pa.uint32())
        self._root, self._long_terms = _Node(), {}
        for term_id, (term, edits) in enumerate(tolerances.items()):
            if len(term) > MAX_TERM_LETTERS:
                self._long_terms[term] = term_id
                continue
            node = self._root
            for char in term:
                node = node.children.setdefault(char_to_id[char], _Node())
                node.edits = max(node.edits, edits)
            node.term = term_id

    def search(self, words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(term_id, word_indices, edit_distances)`` for the words within each term's tolerance."""
        lengths = pc.utf8_length(words).to_numpy()
        for index in (
            np.flatnonzero(lengths > MAX_TERM_LETTERS) if self._long_terms else ()
        ):
            if (term_id := self._long_terms.get(words[index].as_py())) is not None:
                yield term_id, np.array([index]), np.array([0])
        eligible_indices = np.flatnonzero(
            (lengths > 0) & (lengths <= MAX_TERM_LETTERS + MAX_EDITS)
        )
        batch_size = _MAX_MASK_CELLS // (len(self._alphabet) + 1)
        for start in range(0, len(eligible_indices), batch_size):
            indices = eligible_indices[start : start + batch_size]
            masks = self._letter_masks(words.take(indices), lengths[indices])
            states = [
                np.full(len(indices), (2 << edits) - 1, np.uint32)
                for edits in range(MAX_EDITS + 1)
            ]
            accept_masks = np.uint32(1) << lengths[indices].astype(np.uint32)
            for term_id, active, final_states in self._walk(
                self._root, masks, np.arange(len(indices)), states
            ):
                distances = sum(
                    (state & accept_masks[active]) == 0 for state in final_states
                )
                is_match = distances <= self.tolerances[term_id]
                yield term_id, indices[active[is_match]], distances[is_match]

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return bitmasks of the positions at which each character of the trie's alphabet occurs in each word."""
        code_points = np.frombuffer(
            str(texts_to_bytes(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        char_ids = (
            pc.index_in(code_points, self._alphabet)
            .fill_null(len(self._alphabet))
            .to_numpy()
        )
        word_indices = np.repeat(np.arange(len(words)), lengths)
        bits = np.uint32(2) << (
            np.arange(len(code_points)) - lengths_to_offsets(lengths)[word_indices]
        ).astype(np.uint32)
        masks = np.zeros((len(self._alphabet) + 1) * len(words), np.uint32)
        np.add.at(masks, char_ids * len(words) + word_indices, bits)
        return masks.reshape(-1, len(words))

    def _walk(
        self,
        node: _Node,
        masks: np.ndarray,
        active: np.ndarray,
        states: list[np.ndarray],
    ) -> Iterator[tuple]:
        """Yield each reachable term id below ``node``, with the indices and state vectors of the words still active."""
        shifted = [state << 1 for state in states]
        edit_transitions = [
            state | shifted_state for state, shifted_state in zip(states[:-1], shifted)
        ]
        for char_id, child in node.children.items():
            mask = (
                masks[char_id]
                if len(active) == masks.shape[1]
                else masks[char_id][active]
            )
            next_states = [shifted[0] & mask]
            for edits in range(child.edits):
                next_states.append(
                    shifted[edits + 1] & mask
                    | edit_transitions[edits]
                    | next_states[edits] << 1
                )
            next_active = active
            if not next_states[-1].all():
                nonzero_indices = np.flatnonzero(next_states[-1] != 0)
                next_active, next_states = active[nonzero_indices], [
                    state[nonzero_indices] for state in next_states
                ]
            if len(next_active):
                if child.term is not None:
                    yield child.term, next_active, next_states
                yield from self._walk(child, masks, next_active, next_states)
