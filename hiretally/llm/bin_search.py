"""Bin packing for one bounded group of pieces: best-fit decreasing, then swap-based local search.

A bin is a list of piece indices, and ``sizes[piece]`` is a piece's size.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
PiecesBySize = dict[int, tuple[int, ...]]


class _SizeIndex:
    """Index from size to bin ids, with the available sizes tracked in an integer bitset."""

    def __init__(self) -> None:
        self.bins: dict[int, set[int]] = defaultdict(set)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self.bins[size].add(bin_id)
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        self.bins[size].remove(bin_id)
        if not self.bins[size]:
            self._sizes ^= 1 << size

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest indexed size that is at most ``max_size``, or -1 if there is none."""
        return (self._sizes & ((2 << max_size) - 1)).bit_length() - 1

    def smallest_from(self, min_size: int) -> int | None:
        upper_bits = self._sizes >> min_size
        return (
            min_size + (upper_bits & -upper_bits).bit_length() - 1
            if upper_bits
            else None
        )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each piece, largest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    free_space_index = _SizeIndex()
    for piece in sorted(range(len(sizes)), key=lambda piece: -sizes[piece]):
        free_space = free_space_index.smallest_from(sizes[piece])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = next(iter(free_space_index.bins[free_space]))
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(piece)
        free_space_index.add(free_space - sizes[piece], bin_id)
    return bins


def _get_swap_candidates(
    pieces: Bin, sizes: Sequence[int]
) -> tuple[PiecesBySize, PiecesBySize]:
    """Return the single pieces and the pairs that a bin can swap out, each keyed by total size."""
    size_groups = defaultdict(list)
    for piece in pieces:
        size_groups[sizes[piece]].append(piece)
    # Two pieces per size cover every possible pair total, which keeps bins with many tiny pieces cheap.
    candidates = [piece for group in size_groups.values() for piece in group[:2]]
    return {sizes[piece]: (piece,) for piece in candidates}, {
        sizes[a] + sizes[b]: (a, b) for a, b in combinations(candidates, 2)
    }


class _DonorPool:
    """Tracks the bins that can still donate pieces in the current pass."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int]):
        self._bins, self._sizes = bins, sizes
        self.singles = _SizeIndex()
        self.pairs = _SizeIndex()
        self.offers: dict[int, dict[_SizeIndex, PiecesBySize]] = {}

    def enter(self, bin_id: int) -> None:
        self.offers[bin_id] = dict(
            zip(
                (self.singles, self.pairs),
                _get_swap_candidates(self._bins[bin_id], self._sizes),
            )
        )
        for index, candidates in self.offers[bin_id].items():
            for size in candidates:
                index.add(size, bin_id)

    def leave(self, bin_id: int) -> None:
        for index, candidates in self.offers.pop(bin_id).items():
            for size in candidates:
                index.remove(size, bin_id)

    def best_exchange(
        self, pieces: Bin, free_space: int
    ) -> tuple[int, tuple[int, ...], _SizeIndex, int]:
        """Find the move, one-for-one swap or two-for-one swap that fills the most of ``free_space``.

        Returns the gain, the outgoing pieces, and the index and total size that identify the incoming pieces.
        """
        singles, pairs = _get_swap_candidates(pieces, self._sizes)
        best_swap = (0, (), self.singles, 0)
        for candidates, index in (
            ({0: ()}, self.singles),
            (singles, self.singles),
            (singles, self.pairs),
            (pairs, self.singles),
        ):
            for outgoing_size, outgoing in candidates.items():
                incoming_size = index.largest_up_to(outgoing_size + free_space)
                if incoming_size - outgoing_size > best_swap[0]:
                    best_swap = (
                        incoming_size - outgoing_size,
                        outgoing,
                        index,
                        incoming_size,
                    )
        return best_swap


def _run_swap_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, with pieces from emptier bins. Return whether any bin changed."""
    loads = [sum(sizes[piece] for piece in pieces) for pieces in bins]
    underfull_ids = sorted(
        (bin_id for bin_id, load in enumerate(loads) if 0 < load < capacity),
        key=lambda i: -loads[i],
    )
    donors, changed = _DonorPool(bins, sizes), False
    for bin_id in underfull_ids:
        donors.enter(bin_id)
    for bin_id in underfull_ids:
        donors.leave(bin_id)
        while 0 < loads[bin_id] < capacity:
            gain, outgoing, index, incoming_size = donors.best_exchange(
                bins[bin_id], capacity - loads[bin_id]
            )
            if not gain:
                break
            donor_id = min(index.bins[incoming_size], key=lambda i: (loads[i], i))
            # The sum of squared loads increases if and only if the receiving bin ends up fuller than the donor was.
            if loads[bin_id] + gain <= loads[donor_id]:
                break
            incoming = donors.offers[donor_id][index][incoming_size]
            donors.leave(donor_id)
            bins[bin_id] = [
                piece for piece in bins[bin_id] if piece not in outgoing
            ] + list(incoming)
            bins[donor_id] = [
                piece for piece in bins[donor_id] if piece not in incoming
            ] + list(outgoing)
            loads[bin_id], loads[donor_id], changed = (
                loads[bin_id] + gain,
                loads[donor_id] - gain,
                True,
            )
            donors.enter(donor_id)
    return changed


def improve_packing(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Swap pieces between underfull bins while that increases the sum of squared loads, dropping emptied bins.

    The search terminates because the sum is a bounded integer that increases with every swap.
    """
    bins = [list(pieces) for pieces in bins]
    while _run_swap_pass(bins, sizes, capacity):
        bins = [pieces for pieces in bins if pieces]
    return bins
