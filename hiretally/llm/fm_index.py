"""A bidirectional FM-index over a word list, for batched approximate search at edit distance one.

The indexed text is the cyclic string ``$word$word...``. A pattern is represented by two suffix array intervals
of equal size, one for the text and one for its reverse. Keeping them synchronized allows a match to be extended
in either direction (Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT", 2009).

A single edit leaves one half of a word unchanged. The search matches that half exactly, from the midpoint to
its delimiter, then reverses direction and matches the other half with one edit. The two choices of
exact half form a search scheme as defined by Kucherov, Salikhov and Tsur (2016).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

LEFT, RIGHT = -1, 1

_DELIMITER = 0
_QUERY_BATCH_SIZE = 1 << 13


def sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted cyclic rotations, using prefix doubling. Rotations must be distinct."""
    keys, prefix_length = text.astype(np.int64), 1
    while True:
        while (radix := int(keys.max()) + 1) < 1 << 31 and prefix_length < len(text):
            keys = keys * radix + np.roll(keys, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(keys)
        ranks = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) > 0)
        if ranks[-1] == len(text) - 1 or prefix_length >= len(text):
            return order
        keys[order] = ranks


class _Matches(NamedTuple):
    """Partial matches. ``low`` is the interval start for the search direction and ``mirror`` for the opposite one."""

    query: np.ndarray
    next_place: np.ndarray
    low: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Matches":
        return _Matches(*(column[indexer] for column in self))

    def moved(self, offset: int) -> "_Matches":
        return self._replace(next_place=self.next_place + offset)


class _WaveletBWT:
    """The Burrows-Wheeler transform for one search direction, stored as a wavelet matrix.

    Uses four bytes per symbol per alphabet bit. Rank queries also count the smaller symbols in the interval.
    """

    def __init__(self, text: np.ndarray, word_ids: np.ndarray):
        suffix_array = sorted_rotations(text)
        # Rotations that start with a delimiter sort first, and each continues with a complete word.
        self.word_at = word_ids[
            suffix_array[: np.count_nonzero(text == _DELIMITER)] + 1
        ]
        symbols, self._levels = text[suffix_array - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_one = (symbols >> bit) & 1 == 1
            self._levels.append(
                (bit, np.concatenate([[0], np.cumsum(~is_one)]).astype(np.int32))
            )
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        counts = np.bincount(text)
        self._to_rank = np.cumsum(counts) - counts
        self._to_rank[symbols[starts]] -= starts

    def extend(self, matches: _Matches, symbols: np.ndarray) -> _Matches:
        """Extend each match by its corresponding symbol. Extensions that do not occur in the text get size 0."""
        low = matches.low
        size = matches.size
        mirror = matches.mirror
        for bit, zero_ranks in self._levels:
            is_one = (symbols >> bit) & 1 == 1
            zeros_before = zero_ranks[low]
            zeros_in_range = zero_ranks[low + size] - zeros_before
            low = np.where(is_one, zero_ranks[-1] + low - zeros_before, zeros_before)
            size = np.where(is_one, size - zeros_in_range, zeros_in_range)
            mirror = mirror + zeros_in_range * is_one
        return matches._replace(
            low=low + self._to_rank[symbols], mirror=mirror, size=size
        )

    def branch(self, matches: _Matches) -> tuple[_Matches, np.ndarray]:
        """Return every single-symbol extension of each match that occurs in the text, along with the added symbols."""
        low = matches.low
        size = matches.size
        mirror = matches.mirror
        parents = np.arange(len(low))
        symbols = np.zeros(len(low), np.int64)
        for bit, zero_ranks in self._levels:
            zeros_before = zero_ranks[low]
            zeros_in_range = zero_ranks[low + size] - zeros_before
            zero_branch = parents, symbols, zeros_before, mirror, zeros_in_range
            one_branch = (
                parents,
                symbols | 1 << bit,
                zero_ranks[-1] + low - zeros_before,
                mirror + zeros_in_range,
                size - zeros_in_range,
            )
            columns = [np.concatenate(pair) for pair in zip(zero_branch, one_branch)]
            non_empty = np.flatnonzero(columns[-1])
            parents, symbols, low, mirror, size = (
                column[non_empty] for column in columns
            )
        return (
            matches.take(parents)._replace(
                low=low + self._to_rank[symbols], mirror=mirror, size=size
            ),
            symbols,
        )


class WordIndex:
    """An index of one or more distinct, non-empty words, each identified by its position in the input list."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(self._lengths)
        self._starts = ends - self._lengths + np.arange(1, len(words) + 1)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, ends - self._lengths, _DELIMITER)
        word_ids = np.repeat(np.arange(len(words)), self._lengths + 1)
        reverse_idx = -np.arange(len(self._text))
        self._sides = {
            LEFT: _WaveletBWT(self._text, word_ids),
            RIGHT: _WaveletBWT(self._text[reverse_idx], word_ids[reverse_idx]),
        }

    def _symbols_at(self, positions: np.ndarray) -> np.ndarray:
        return self._text.take(positions, mode="wrap")

    def _to_delimiter(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches exactly along their queries up to and including the delimiter, dropping any that mismatch."""
        completed = [matches.take(slice(0))]
        while len(matches.query):
            symbols = self._symbols_at(matches.next_place)
            extended = self._sides[direction].extend(matches, symbols)
            completed.append(
                extended.take((extended.size > 0) & (symbols == _DELIMITER))
            )
            matches = extended.take(
                np.flatnonzero((extended.size > 0) & (symbols != _DELIMITER))
            ).moved(direction)
        return _Matches(*map(np.concatenate, zip(*completed)))

    def _with_one_error(self, matches: _Matches, direction: int) -> Iterator[_Matches]:
        """Yield the full-word matches that complete ``matches`` with exactly one edit.

        The edit is applied at the first mismatch with the query, so each word is found only once.
        """
        while len(matches.query):
            extended, symbols = self._sides[direction].branch(matches)
            expected = self._symbols_at(extended.next_place)
            lookahead = self._symbols_at(extended.next_place + direction)
            is_mismatch = symbols != expected
            is_letter = symbols != _DELIMITER
            query_has_more = expected != _DELIMITER
            is_deletion = is_mismatch & query_has_more & (symbols == lookahead)
            insertions = extended.take(is_mismatch & is_letter)
            substitutions = extended.take(
                is_mismatch & is_letter & query_has_more
            ).moved(direction)
            deletions = extended.take(is_deletion & is_letter).moved(2 * direction)
            yield extended.take(is_deletion & ~is_letter)
            yield self._to_delimiter(
                _Matches(
                    *map(np.concatenate, zip(insertions, substitutions, deletions))
                ),
                direction,
            )
            # Prune intervals of size 1, which contain only the query itself.
            matches = extended.take(
                ~is_mismatch & is_letter & (extended.size > 1)
            ).moved(direction)

    def near_words(
        self, queries: np.ndarray, exact_half: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query, word)`` ID pairs at edit distance one. Queries are IDs of indexed words.

        Only finds words that exactly match the query's ``LEFT`` or ``RIGHT`` half, as selected by ``exact_half``.
        The left half has ``length // 2`` code points.
        """
        fuzzy_half = -exact_half
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            zeros = np.zeros(len(batch), np.int64)
            initial = _Matches(
                batch,
                self._beside_middle(batch, exact_half),
                zeros,
                zeros,
                zeros + len(self._text),
            )
            exact = self._to_delimiter(initial, exact_half)
            flipped = _Matches(
                exact.query,
                self._beside_middle(exact.query, fuzzy_half),
                exact.mirror,
                exact.low,
                exact.size,
            )
            for matches in self._with_one_error(flipped, fuzzy_half):
                if len(matches.query):
                    yield matches.query, self._sides[fuzzy_half].word_at[matches.low]

    def _beside_middle(self, word_ids: np.ndarray, side: int) -> np.ndarray:
        return self._starts[word_ids] + self._lengths[word_ids] // 2 - (side == LEFT)
