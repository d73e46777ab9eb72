"""A word-level suffix automaton for one shard of reference passages."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Index of every contiguous word sequence in a set of passages and where its first occurrence ends.

    Attributes:
        moves: Each state's transitions, keyed by word.
        link: Each state's suffix link.
        longest: The length of each state's longest word sequence.
        first_end: The end position of each state's first occurrence in the concatenated passages.
        numbers: The passage ids, in ascending order.
        offsets: The passage boundaries in the concatenated sequence.
    """

    moves: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    first_end: list[int] = field(default_factory=lambda: [-1])
    numbers: list[int] = field(default_factory=list)
    offsets: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from ``(passage_id, words)`` pairs sorted by ascending id."""
        automaton, last_state = cls(), 0
        for passage_id, words in passages:
            # The None sentinel never occurs in text, so matches cannot cross passage boundaries.
            for word in (*words, None):
                last_state = automaton._append(last_state, word)
            automaton.numbers.append(passage_id)
            automaton.offsets.append(automaton.longest[last_state])
        return automaton

    def matching_statistics(
        self, passage_id: int, words: Iterable[bytes]
    ) -> Iterator[int]:
        """Yield, for each word, the length of the longest sequence ending there that occurs earlier in the shard.

        An occurrence is earlier if it is in a passage with an id below ``passage_id``, or at a lower
        offset in the same passage.
        """
        transitions = self.moves
        link = self.link
        max_length = self.longest
        first_end = self.first_end
        passage_index = bisect_left(self.numbers, passage_id)
        end_limit = self.offsets[passage_index]
        limit_step = int(
            self.numbers[passage_index : passage_index + 1] == [passage_id]
        )
        state = length = 0
        for word in words:
            target = transitions[state].get(word)
            while state and (target is None or first_end[target] >= end_limit):
                state = link[state]
                length = max_length[state]
                target = transitions[state].get(word)
            if target is not None and first_end[target] < end_limit:
                state, length = target, length + 1
            end_limit += limit_step
            yield length

    def _append(self, last_state: int, word: bytes | None) -> int:
        transitions = self.moves
        link = self.link
        max_length = self.longest
        new_state = self._add_state(
            {}, 0, max_length[last_state] + 1, max_length[last_state]
        )
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if max_length[target] == max_length[state] + 1:
            link[new_state] = target
            return new_state
        clone = self._add_state(
            transitions[target].copy(),
            link[target],
            max_length[state] + 1,
            self.first_end[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        link[target] = link[new_state] = clone
        return new_state

    def _add_state(
        self, transitions: dict, link: int, max_length: int, first_end: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        self.first_end.append(first_end)
        return len(self.link) - 1
