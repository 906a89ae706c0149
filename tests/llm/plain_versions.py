"""Pure-Python reference implementations of the Merkle manifest and spelling variant grouping."""

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: Sequence) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _levels(nodes: list[str], fanout: int) -> list[list[str]]:
    parents = [
        sha256(*nodes[start : start + fanout]) for start in range(0, len(nodes), fanout)
    ]
    return [nodes, *_levels(parents, fanout)] if len(nodes) > 1 else [nodes]


def _build_merkle_proof(
    levels: list[list[str]], index: int, digest: str, fanout: int
) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        index, offset = divmod(index, fanout)
        children = level[index * fanout : (index + 1) * fanout]
        siblings += children[:offset] + children[offset + 1 :]
        digest = sha256(*children[:offset], digest, *children[offset + 1 :])
    return siblings, digest


def expected_manifest_rows(
    rows: Sequence[tuple], modified_rows: Mapping[tuple, tuple], fanout: int = 16
) -> list[tuple]:
    """Build the expected manifest for (id, source, language, length, text) rows.

    ``modified_rows`` maps original rows to their altered versions in the copy being verified.
    """
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        _levels([hash_leaf(row) for row in group], fanout) for group in source_groups
    ]
    top_tree = _levels([subtree[-1][0] for subtree in subtrees], fanout)
    result = []
    for source_index, (group, subtree) in enumerate(zip(source_groups, subtrees)):
        for leaf_index, row in enumerate(group):
            subtree_proof, subroot = _build_merkle_proof(
                subtree, leaf_index, hash_leaf(modified_rows.get(row, row)), fanout
            )
            top_proof, computed_root = _build_merkle_proof(
                top_tree, source_index, subroot, fanout
            )
            root = top_tree[-1][0]
            result.append(
                (
                    row[0],
                    hash_leaf(row),
                    subtree[-1][0],
                    root,
                    sha256(*subtree_proof, *top_proof),
                    computed_root,
                    computed_root == root,
                )
            )
    return result


def extract_alpha_tokens(text: str | None) -> list[str]:
    return [
        token.translate(LOWER_ASCII)
        for token in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def generate_single_edits(word: str, alphabet: Iterable[str]) -> set[str]:
    splits = [
        (word[:i], word[i + num_deleted :])
        for i in range(len(word) + 1)
        for num_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def expected_variant_rows(
    tokens: Iterable[str], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    canonical_forms = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            w,
            canonical_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(canonical_forms.get(w)),
        )
        for w, n in counts.items()
    ]
