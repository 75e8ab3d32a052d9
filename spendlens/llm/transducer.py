"""A byte-level BPE tokenizer compiled into a deterministic transducer from characters to token counts.

It composes three state machines: one matches special tokens, one applies the split pattern, and one
buffers bytes whose tokenization may depend on later input. Like a lazy DFA in a regex engine, the
transducer compiles transitions on first use and stores them in a bounded cache.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, pairwise, repeat
from typing import NamedTuple

from tokenizers import Tokenizer

TRANSITION_CACHE_SIZE = 1_000_000
ENCODING_CACHE_SIZE = 100_000

END = ""
OWNER = "owner"
LETTER = "L"
NUMBER = "N"
SIGN = "S"
SPACE = "W"
NO_PIECE = ""

# English contractions that the split pattern treats as separate pieces (pre-tokens).
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CONTRACTION_PREFIXES = {contraction[:-1] for contraction in CONTRACTIONS}


class State(NamedTuple):
    """Input that has been consumed but not yet counted, with fields in text order.

    ``pending`` is the unfinalized, byte-level encoded suffix of the current piece, of character class ``kind``.
    ``held`` characters need lookahead to determine their piece. ``special`` is a partial special-token match.
    """

    kind: str = NO_PIECE
    pending: str = ""
    held: str = ""
    special: str = ""


START = State()


class CountingTransducer:
    """Token counter that matches the tokenizers library exactly, using one transition per character."""

    def __init__(self, path: str, kept_transitions: int = TRANSITION_CACHE_SIZE):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _require_byte_level_bpe(config)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])
        }
        self._token_starts = _proper_prefixes(config["model"]["vocab"])
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._special_starts = _proper_prefixes(self._specials)
        # After this many characters, every state field except ``pending`` is independent of the initial state.
        self._settling_length = max(map(len, self._specials), default=0) + 2 * max(
            map(len, CONTRACTIONS)
        )

        self._token_ends = lru_cache(ENCODING_CACHE_SIZE)(self._merge)
        self._kind_and_spelling = lru_cache(ENCODING_CACHE_SIZE)(self._classify)
        self._tables: dict[State, dict] = {}
        self._kept_transitions = kept_transitions
        self._transitions = 0

    def run(self, state: State, characters: Iterable[str]) -> tuple[State, int]:
        """Consume the characters and return the final state and emitted token count. ``END`` terminates a text."""
        table, total = self._table(state), 0
        for char in characters:
            try:
                table, emitted = table[char]
            except KeyError:
                table, emitted = self._compile(table, char)
            total += emitted
        return table[OWNER], total

    def state_map(
        self, entry_states: Iterable[State], chunk: str, is_last: bool
    ) -> dict[State, tuple[State, int]]:
        """Map each entry state to its exit state and token count for a chunk. Runs that converge are merged."""
        prefix_length = 256
        prefix_runs = {
            entry: self.run(entry, chunk[:prefix_length]) for entry in entry_states
        }
        suffix_runs = {
            state: self.run(state, chunk[prefix_length:])
            for state in {state for state, _ in prefix_runs.values()}
        }
        results = {}
        for entry, (state, prefix_count) in prefix_runs.items():
            state, suffix_count = suffix_runs[state]
            state, flush_count = self.run(state, [END] * is_last)
            results[entry] = state, prefix_count + suffix_count + flush_count
        return results

    def states_after(self, context: str) -> set[State]:
        """Return the possible states after ``context``, assuming a finalized token ends in its first half."""
        states = {self.run(START, context[: self._settling_length])[0]}
        midpoint = max(len(context) // 2, self._settling_length)
        for char in context[self._settling_length : midpoint]:
            states = {self.run(state, char)[0] for state in states}
            longest = max(states, key=lambda state: len(state.pending))
            for suffix_length in range(min(len(longest.pending), len(char.encode()))):
                pending, _ = self._settle(
                    longest.pending[len(longest.pending) - suffix_length :]
                )
                states.add(longest._replace(pending=pending))
        return {self.run(state, context[midpoint:])[0] for state in states}

    def _table(self, state: State) -> dict:
        """Return the state's transition table: character to (next table, token count), and ``OWNER`` to the state."""
        return self._tables.get(state) or self._tables.setdefault(state, {OWNER: state})

    def _compile(self, table: dict, char: str) -> tuple[dict, int]:
        state = table[OWNER]
        if self._transitions >= self._kept_transitions:
            for cached_table in self._tables.values():
                cached_table.clear()
            self._tables, self._transitions = {}, 0
            table = self._table(state)
        self._transitions += 1
        next_state, emitted = self._spot_special(state, char)
        table[char] = self._table(next_state), emitted
        return table[char]

    def _spot_special(self, state: State, char: str) -> tuple[State, int]:
        buffer, emitted = state.special + char, 0
        while buffer and (
            char == END
            or buffer not in self._special_starts
            and buffer not in self._specials
        ):
            state, count = self._split(state, buffer[0])
            buffer, emitted = buffer[1:], emitted + count
        if char == END or buffer in self._specials:
            return START, emitted + self._split(state, END)[1] + (char != END)
        return State(*state[:3], buffer), emitted

    def _split(self, state: State, char: str) -> tuple[State, int]:
        r"""Run one step of the pattern ``contraction| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``."""
        kind, encoded_char = self._kind_and_spelling(char)
        if state.kind == SPACE:
            # The last whitespace character before a word is split from its run; a plain space prefixes the word.
            last_space = self._kind_and_spelling(state.held)[1]
            if kind == SPACE:
                return self._extend(SPACE, state.pending + last_space, held=char)
            if char == END:
                return START, self._count(state.pending + last_space)
            if state.held == " ":
                return self._extend(
                    kind, last_space + encoded_char, self._count(state.pending)
                )
            return self._begin(
                char, self._count(state.pending) + self._count(last_space)
            )
        if state.held:
            if char != END and state.held + char in CONTRACTION_PREFIXES:
                return State(held=state.held + char), 0
            if state.held + char in CONTRACTIONS:
                return START, self._count(state.held + char)
            next_state, emitted = self._extend(SIGN, "'")
            for replayed_char in [*state.held[1:], char]:
                next_state, count = self._split(next_state, replayed_char)
                emitted += count
            return next_state, emitted
        if kind == state.kind != NO_PIECE:
            return self._extend(kind, state.pending + encoded_char)
        return self._begin(char, self._count(state.pending))

    def _begin(self, char: str, emitted: int) -> tuple[State, int]:
        kind, encoded_char = self._kind_and_spelling(char)
        if kind == SPACE:
            return State(SPACE, held=char), emitted
        return (
            (State(held=char), emitted)
            if char in ("'", END)
            else self._extend(kind, encoded_char, emitted)
        )

    def _extend(
        self, kind: str, piece: str, emitted: int = 0, held: str = ""
    ) -> tuple[State, int]:
        pending, finalized_count = self._settle(piece)
        return State(kind, pending, held), emitted + finalized_count

    def _settle(self, piece: str) -> tuple[str, int]:
        """Finalize the tokens that later input cannot change. Return the pending suffix and the finalized count.

        For any continuation, a token ends either here or where a suffix of the piece begins a longer token.
        Bytes before a token boundary are encoded independently, so boundaries shared by all those encodings are final.
        """
        ends = self._token_ends(piece)
        shared_ends = set(ends)
        for start in range(len(piece)):
            if shared_ends and piece[start:] in self._token_starts:
                shared_ends.intersection_update(self._token_ends(piece[:start]))
        return piece[max(shared_ends, default=0) :], len(shared_ends)

    def _count(self, piece: str) -> int:
        return len(self._token_ends(piece))

    def _merge(self, piece: str) -> tuple[int, ...]:
        """Apply BPE merges to a complete piece and return the end offset of each token."""
        parts = list(piece)
        no_merge_rank = len(self._ranks)
        while len(parts) > 1:
            ranks = list(map(self._ranks.get, pairwise(parts), repeat(no_merge_rank)))
            if (best_rank := min(ranks)) == no_merge_rank:
                break
            index = ranks.index(best_rank)
            parts[index] += parts.pop(index + 1)
        return tuple(accumulate(map(len, parts)))

    def _classify(self, char: str) -> tuple[str, str]:
        """Return the character's class and byte-level encoding, probing the library to match its Unicode tables."""
        if char == END:
            return NO_PIECE, ""
        examples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
        kinds = (
            kind
            for kind, example in examples.items()
            if len(self._pre_tokenize(example + char)) == 1
        )
        return next(kinds, SPACE), self._pre_tokenize(char)[0][0]


def _proper_prefixes(words: Iterable[str]) -> set[str]:
    return {word[:length] for word in words for length in range(1, len(word))}


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = [token["content"] for token in added_tokens]
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            token[0] in other[1:] or token in other[:-1]
            for token in special_tokens
            for other in special_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, with special tokens that cannot overlap, can be compiled"
        )


@lru_cache(maxsize=1)
def transducer_for(path: str) -> CountingTransducer:
    """Return the per-process transducer, whose compiled transitions are reused across tasks."""
    return CountingTransducer(path)
