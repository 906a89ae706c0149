"""Exact Levenshtein distances between sequences of words."""

from collections.abc import Hashable, Sequence


def is_within_edit_distance(first: Sequence, second: Sequence, max_edits: int) -> bool:
    """Return whether the sequences differ by at most ``max_edits`` insertions, deletions and substitutions.

    Branches recursively at each mismatch. Intended for small ``max_edits``, where it runs in linear time.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), None)
    if mismatch is None:
        return True
    return max_edits > 0 and any(
        is_within_edit_distance(
            first[mismatch + skip_first :],
            second[mismatch + skip_second :],
            max_edits - 1,
        )
        for skip_first, skip_second in ((1, 1), (1, 0), (0, 1))
    )


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999).
    """
    match_masks: dict[Hashable, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance
