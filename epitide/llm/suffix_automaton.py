"""A suffix automaton over sequences of words (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognises every substring of the word sequences added, using at most two states per word.

    Attributes:
        moves: Transition table for each state, mapping a word to the next state.
        lengths: Length of the longest substring in each state.
        links: Suffix link for each state, pointing to the state of its longest suffix that belongs
            to a different state; -1 for the root.
    """

    moves: list[dict] = field(default_factory=lambda: [{}])
    lengths: list[int] = field(default_factory=lambda: [0])
    links: list[int] = field(default_factory=lambda: [-1])

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest indexed substring ending at each word."""
        transitions = self.moves
        lengths = self.lengths
        links = self.links
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths

    def add(self, words: Iterable[Hashable]) -> list[int]:
        """Add a sequence and return each word's longest match length against all earlier input."""
        transitions = self.moves
        lengths = self.lengths
        links = self.links
        last_state, match_lengths = 0, []
        for word in words:
            state, new_state = last_state, 0
            if word not in transitions[last_state]:
                new_state = len(transitions)
                transitions.append({})
                lengths.append(lengths[last_state] + 1)
                links.append(0)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = new_state
                    state = links[state]

            match_state = 0
            if state >= 0:
                match_state = transitions[state][word]
                if lengths[match_state] > lengths[state] + 1:
                    match_state = self._split(state, word)
            if new_state:
                links[new_state] = match_state
            match_lengths.append(lengths[match_state])
            last_state = new_state or match_state
        return match_lengths

    def _split(self, state: int, word: Hashable) -> int:
        """Clone the state reached from ``state`` on ``word``, splitting off its shorter strings."""
        transitions, links = self.moves, self.links
        original = transitions[state][word]
        clone = len(transitions)
        transitions.append(transitions[original].copy())
        self.lengths.append(self.lengths[state] + 1)
        links.append(links[original])
        links[original] = clone
        while state >= 0 and transitions[state][word] == original:
            transitions[state][word] = clone
            state = links[state]
        return clone
