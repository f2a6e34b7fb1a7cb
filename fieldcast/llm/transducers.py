"""A byte-level BPE tokenizer as two deterministic transducers: one splits words, the other counts their tokens."""

from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np

# Sentinel bytes for a special token and the end of a text. Neither occurs in valid UTF-8.
SPECIAL_MARK, END_MARK = b"\xfe", b"\xff"

# Splitter input symbols. Whitespace before a word and the apostrophe of a one- or two-letter contraction
# have dedicated symbols, so the automaton needs no lookahead.
(
    LETTER,
    DIGIT,
    OTHER,
    BLANK,
    LAST_SPACE,
    LAST_BLANK,
    SHORT_QUOTE,
    LONG_QUOTE,
    MARK,
    CONTINUATION,
) = SYMBOLS = range(10)
# Splitter states: inside a run, after a word's leading space, between words, or in a contraction.
LETTERS, DIGITS, OTHERS, BLANKS, LED, BETWEEN, ONE_TO_GO, TWO_TO_GO = STATES = range(8)

_OPENS = (LETTERS, DIGITS, OTHERS, BLANKS, LED, BETWEEN, ONE_TO_GO, TWO_TO_GO, BETWEEN)
_CONTRACTIONS = {
    SHORT_QUOTE: (b"s", b"t", b"m", b"d"),
    LONG_QUOTE: (b"re", b"ve", b"ll"),
}
_CHUNK_BYTES = 64
# A cached transition and its state use about 240 bytes per worker. Whole words are cached too, so only
# transitions shared by many words are worth the memory.
_MAX_TRANSITIONS = 40_000
_MOST_WORDS, _LONGEST_KEPT_WORD = 150_000, 32
_NO_MERGE_RANK = 1 << 62
# Below this many words, the scalar loop is faster than the vectorized path.
_MIN_VECTORIZED_BATCH = 48


def _split_step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the splitter's next state and whether a new word starts at this symbol."""
    if symbol == CONTINUATION:
        return state, False
    if state in (ONE_TO_GO, TWO_TO_GO) and symbol == LETTER:
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    run_state = OTHERS if symbol in _CONTRACTIONS else _OPENS[symbol]
    if run_state <= BLANKS and state in (run_state, LED):
        return run_state, False
    return _OPENS[symbol], True


@dataclass(frozen=True)
class Splitter:
    """The word-splitting automaton, with an id for every state map that a chunk of text can produce."""

    symbol_of: np.ndarray
    following: np.ndarray
    emits: np.ndarray
    maps: np.ndarray
    extended: np.ndarray
    composed: np.ndarray

    @classmethod
    def of(cls, symbol_table: np.ndarray) -> "Splitter":
        """Compile the lookup tables. `symbol_table` classifies code points as letter, digit, whitespace or other."""
        transitions = np.array(
            [[_split_step(state, symbol) for symbol in SYMBOLS] for state in STATES]
        )
        next_states, maps = transitions[..., 0], [tuple(STATES)]
        for state_map in maps:
            maps += sorted(
                {
                    tuple(next_states[state_map, symbol]) for symbol in SYMBOLS
                }.difference(maps)
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        extended = [
            [map_ids[tuple(next_states[state_map, symbol])] for symbol in SYMBOLS]
            for state_map in maps
        ]
        composed = [
            [map_ids[tuple(second[state] for state in first)] for second in maps]
            for first in maps
        ]
        return cls(
            symbol_table,
            next_states,
            transitions[..., 1] > 0,
            np.array(maps),
            np.array(extended),
            np.array(composed),
        )

    def _symbols(self, data: np.ndarray) -> np.ndarray:
        symbols = np.concatenate(
            [self.symbol_of[:128], np.uint8([CONTINUATION] * 126 + [MARK] * 2)]
        ).take(data)
        lead_idx = np.flatnonzero((data >= 0xC0) & (symbols != MARK))
        width = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        codes = data[lead_idx] & (0x7F >> width)
        for offset in (1, 2, 3):
            codes = np.where(
                offset < width,
                codes << 6 | data.take(lead_idx + offset, mode="clip") & 0x3F,
                codes,
            )
        symbols[lead_idx] = self.symbol_of.take(codes, mode="clip")
        blank_idx = np.flatnonzero(symbols == BLANK)
        next_symbols = symbols[
            blank_idx + 1 + (data[blank_idx] >= 0xC0) + (data[blank_idx] >= 0xE0)
        ]
        last_blank_idx = blank_idx[(next_symbols != BLANK) & (next_symbols != MARK)]
        symbols[last_blank_idx] = np.where(
            data[last_blank_idx] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quote_idx = np.flatnonzero(data == ord("'"))
        for symbol, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                next_bytes = data.take(
                    quote_idx[:, None] + 1 + np.arange(len(suffix)), mode="clip"
                )
                symbols[quote_idx[(next_bytes == list(suffix)).all(axis=1)]] = symbol
        return symbols

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in UTF-8 `data`, which must end with a sentinel byte.

        A vectorized pass computes each chunk's state map. A parallel prefix scan then composes the maps to get
        each chunk's initial state, and a second vectorized pass emits the word boundaries.
        """
        symbols = np.pad(
            self._symbols(data),
            (0, -len(data) % _CHUNK_BYTES),
            constant_values=CONTINUATION,
        )
        columns = np.ascontiguousarray(symbols.reshape(-1, _CHUNK_BYTES).T)
        map_ids = np.zeros(columns.shape[1], np.int64)
        for column in columns:
            map_ids = self.extended.take(map_ids * len(SYMBOLS) + column)
        for level in range((len(map_ids) - 1).bit_length()):
            map_ids[1 << level :] = self.composed[
                map_ids[: -(1 << level)], map_ids[1 << level :]
            ]
        state = np.append(BETWEEN, self.maps[map_ids[:-1], BETWEEN])
        emitted = np.empty(columns.shape, bool)
        for column, is_word_start in zip(columns, emitted):
            transition = state * len(SYMBOLS) + column
            state, is_word_start[:] = self.following.take(transition), self.emits.take(
                transition
            )
        return np.flatnonzero(emitted.T)


class _VectorizedIntMap:
    """Immutable hash map with vectorized lookup of non-negative integer keys. Collisions use binary search."""

    def __init__(self, entries: dict[int, int], default: int) -> None:
        self._keys, self._values = np.array(
            [*sorted(entries.items()), (_NO_MERGE_RANK, default)]
        ).T.copy()
        self._bits = (4 * len(self._keys)).bit_length()
        slots = self._slots(self._keys)
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._places.take(self._slots(keys)).astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._keys.searchsorted(keys[collisions])
        return np.where(
            self._keys.take(indices) == keys,
            self._values.take(indices),
            self._values[-1],
        )


class MergeTransducer:
    """Transducer that reads a word byte by byte and emits the change in token count on each transition.

    Every prefix of a word has exactly one final token that BPE would not merge with the preceding token.
    A state therefore lists the candidate token starts. Each holds the trie node for the bytes read since that
    start, the preceding token, and the token count at that start relative to the current count.

    Transitions are compiled lazily because real text reaches only a small fraction of them, and the total count
    of each short word is cached too. Both caches are cleared when full. Large batches of uncached words use a
    vectorized path instead, which advances all their states with a few array operations per step.
    """

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        most_transitions: int = _MAX_TRANSITIONS,
    ) -> None:
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._parts: list[tuple[int, ...]] = [()] * 256
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "each merge must join two earlier tokens into a new one"
                )
            pair = vocab[left], vocab[right]
            if not self._stay_apart(*pair):
                raise ValueError(
                    "each merge must be reachable through the earlier ones"
                )
            vocab[left + right] = self._merged[pair] = len(self._parts)
            self._parts.append(pair)
        prefixes = sorted(
            {token[:length] for token in vocab for length in range(len(token))}
        )
        nodes = {prefix: 256 * index for index, prefix in enumerate(prefixes)}
        # Maps node + byte to the child node (if longer tokens have this prefix) and the token ending here (if any).
        self._trie = {
            nodes[path[:-1]] + path[-1]: (nodes.get(path), vocab.get(path))
            for path in nodes | vocab
            if path
        }
        packed = {
            key: (node or 0) << 24 | (0 if token is None else token + 1)
            for key, (node, token) in self._trie.items()
        }
        self._steps = _VectorizedIntMap(packed, 0)
        self._ranks = _VectorizedIntMap(
            {left << 24 | right: rank for (left, right), rank in self._merged.items()},
            _NO_MERGE_RANK,
        )
        self._halves = np.array([pair or (0, 0) for pair in self._parts]).T.copy()
        self._most_transitions = most_transitions
        self._transitions: dict[int, tuple[int, int]] = {}
        self._states: list[tuple] = [(0, None, 0)]
        self._rows: dict[tuple, int] = {}
        self._words: dict[bytes, int] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the two tokens takes priority, by undoing their merges in reverse order."""
        rank_limit = _NO_MERGE_RANK
        while self._merged.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _row(self, state: tuple) -> int:
        """Return the offset of a state's 256 transitions, registering the state if it is new."""
        if state not in self._rows:
            self._rows[state] = 256 * len(self._states)
            self._states.append(state)
        return self._rows[state]

    def _compile(self, row: int, byte: int) -> tuple[int, int]:
        state = self._states[row // 256]
        if len(self._transitions) >= self._most_transitions:
            self._transitions.clear()
            self._rows.clear()
            del self._states[1:]
            row = self._row(state)
        last_token, candidates = None, []
        for node, prev_token, count in batched(state, 3):
            node, token = self._trie.get(node + byte, (None, None))
            if (
                last_token is None
                and token is not None
                and (prev_token is None or self._stay_apart(prev_token, token))
            ):
                last_token, delta = token, count + 1
            if node:
                candidates += node, prev_token, count
        candidates[2::3] = [count - delta for count in candidates[2::3]]
        self._transitions[row + byte] = transition = (
            self._row((*candidates, 0, last_token, 0)),
            delta,
        )
        return transition

    def count(self, word: bytes) -> int:
        """Return the number of BPE tokens in `word`."""
        if n_tokens := self._words.get(word, 0):
            return n_tokens
        row, get_transition = 0, self._transitions.get
        for byte in word:
            row, delta = get_transition(row + byte) or self._compile(row, byte)
            n_tokens += delta
        if len(word) <= _LONGEST_KEPT_WORD:
            if len(self._words) >= _MOST_WORDS:
                self._words.clear()
            self._words[word] = n_tokens
        return n_tokens

    def _each_stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized `_stay_apart` for arrays of tokens."""
        is_compatible = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pair_idx):
            is_compatible[pair_idx] = no_earlier_merge = (
                self._ranks[left << 24 | right] >= rank_limit
            )
            max_rank = np.maximum(left, right)
            active = np.flatnonzero(no_earlier_merge & (max_rank >= 256))
            pair_idx = pair_idx.take(active)
            left = left.take(active)
            right = right.take(active)
            split_right = left <= right
            rank_limit = max_rank.take(active) + split_right
            left = np.where(split_right, left, self._halves[1].take(left))
            right = np.where(split_right, self._halves[0].take(right), right)
        return is_compatible

    def _count_abreast(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Vectorized `count` for the words concatenated in `data`, whose `lengths` must be in descending order.

        The candidate token starts of all words are stored together in flat arrays.
        """
        starts = lengths.cumsum() - lengths
        totals = np.zeros(len(lengths), np.int64)
        last_token = np.full(len(lengths), -1)
        word_idx = node = prev_token = count = np.zeros(0, np.int64)
        for offset, n_words in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = np.flatnonzero((node > 0) & (word_idx < n_words))
            new_candidates = (
                np.arange(n_words),
                np.zeros(n_words, np.int64),
                last_token[:n_words],
                totals[:n_words],
            )
            word_idx, node, prev_token, count = map(
                np.append,
                (word_idx[active], node[active], prev_token[active], count[active]),
                new_candidates,
            )
            last_token = data.take(starts[:n_words] + offset).astype(np.int64)
            packed = self._steps[node + last_token.take(word_idx)]
            node = packed >> 24
            token = (packed[: len(active)] & 0xFFFFFF) - 1
            # The last token is the single byte, unless a longer token is compatible with its preceding token.
            is_match = token >= 0
            non_initial = np.flatnonzero(is_match & (prev_token[: len(active)] >= 0))
            is_match[non_initial] = self._each_stays_apart(
                prev_token[non_initial], token[non_initial]
            )
            matches = np.flatnonzero(is_match)
            totals[:n_words] += 1
            last_token[word_idx[matches]], totals[word_idx[matches]] = (
                token[matches],
                count[matches] + 1,
            )
        return totals

    def count_each(self, words: np.ndarray) -> np.ndarray:
        """Return the token count of each word in an array of distinct byte strings."""
        counts = np.fromiter(
            map(self._words.get, words, repeat(0)), np.int64, len(words)
        )
        uncached = np.flatnonzero(counts == 0)
        lengths = np.fromiter(map(len, words[uncached]), np.int64, len(uncached))
        longest, remaining = np.split(np.argsort(-lengths), [_MIN_VECTORIZED_BATCH])
        counts[uncached[longest]] = list(map(self.count, words[uncached[longest]]))
        if len(remaining):
            uncached = uncached[remaining]
            lengths = lengths[remaining]
            counts[uncached] = self._count_abreast(
                np.frombuffer(b"".join(words[uncached]), np.uint8), lengths
            )
            cacheable = uncached[lengths <= _LONGEST_KEPT_WORD][-_MOST_WORDS:]
            if len(self._words) + len(cacheable) > _MOST_WORDS:
                self._words.clear()
            self._words.update(
                zip(words[cacheable], counts[cacheable].tolist(), strict=True)
            )
        return counts
