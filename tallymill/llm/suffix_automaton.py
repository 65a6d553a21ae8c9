"""A generalised suffix automaton that accepts every substring of a set of token sequences.

Uses the construction from Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985), restarted
at the root for each sequence.
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings that share the same end positions.

    `ends[state]` lists those positions as (sequence index, exclusive end index). `whole[state]` lists the sequences
    that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.whole: list[list[int]] = [[] for _ in self._moves]
        self._record_places(sequences)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, ROOT, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _record_places(self, sequences: Sequence[Sequence[int]]) -> None:
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                self.ends[state].append((sequence_index, length))
                if length == len(sequence):
                    self.whole[state].append(sequence_index)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]
        for state in states_by_length:
            self.whole[state] += self.whole[self._link[state]]
