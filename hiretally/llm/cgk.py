"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and coordinate sampling.

At each step, a random walk outputs the current word, then stays or advances based on a random bit derived from
the step and that word (Chakraborty, Goldenberg and Koucký, 2016). Walks over two similar sequences
resynchronize after each edit, so a small edit distance maps to a small Hamming distance. Each LSH key hashes
a few sampled coordinates of one walk's output, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from hiretally.llm.text_arrays import mix64

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 3
_NUM_TRIALS = 600


def _random_words(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(0, 1 << 64, shape, np.uint64)


@dataclass(frozen=True)
class Walks:
    """CGK random walks over fixed-length windows.

    ``coins[step, walk]`` is the random hash multiplier for a step, and ``samples[walk, key]`` holds the
    steps sampled for a key.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        # A walk averages two steps per word; later steps would mostly read padding.
        num_steps = (3 * length + 1) // 2
        samples = rng.integers(
            0, num_steps, (num_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        )
        return cls(_random_words(rng, num_steps, num_walks) | 1, samples)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of word hashes into an array indexed by step, walk and window. Windows are zero-padded."""
        num_windows, length = windows.shape
        padded = np.zeros((num_windows, length + 1), np.uint64)
        padded[:, :length] = windows
        positions = np.tile(
            np.arange(num_windows) * (length + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint64)
        for multipliers, step_output in zip(self.coins, embeddings):
            padded.take(positions, out=step_output, mode="clip")
            positions += (step_output * multipliers[:, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window. Keys are salted so different walks and samples do not match."""
        embeddings = self.embed(windows)
        walk_indices = np.arange(len(self.samples))[:, None]
        keys = np.arange(len(walk_indices) * _KEYS_PER_WALK, dtype=np.uint64).reshape(
            len(walk_indices), -1, 1
        )
        for sample in range(_SAMPLES_PER_KEY):
            keys = mix64(keys + embeddings[self.samples[:, :, sample], walk_indices])
        return keys.reshape(-1, len(windows)).T


def _simulate_edited_windows(
    originals: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``edits`` random edits to each window, truncating or padding with random words to keep its length."""
    num_windows, length = originals.shape
    edited = np.hstack([originals, _random_words(rng, num_windows, edits)])
    columns = np.arange(edited.shape[1])
    for _ in range(edits):
        edit_pos = rng.integers(0, length, (num_windows, 1))
        shift = rng.integers(-1, 2, (num_windows, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= edit_pos), 0, columns[-1]),
            axis=1,
        )
        edited = np.where(
            (columns == edit_pos) & (shift <= 0),
            _random_words(rng, num_windows, 1),
            edited,
        )
    return edited[:, :length]


@lru_cache(maxsize=256)
def walks_for_recall(length: int, edits: int, recall: float) -> Walks:
    """Return enough walks that a copy with ``edits`` edits shares a key with its original with probability ``recall``.

    The theoretical bound is too loose to be useful, so walks are added until simulated copies reach the
    target recall. An exact copy shares every key.
    """
    rng = np.random.default_rng([length, edits])
    originals = _random_words(rng, _NUM_TRIALS, length)
    edited = _simulate_edited_windows(originals, edits, rng)
    walk_batches = []
    while not walk_batches or len(originals) > (1 - recall) * _NUM_TRIALS / 2:
        walk_batches.append(Walks.draw(length, 2, rng))
        missed = ~(
            walk_batches[-1].keys(originals) == walk_batches[-1].keys(edited)
        ).any(axis=1)
        originals = originals[missed]
        edited = edited[missed]
    return Walks(
        np.hstack([walks.coins for walks in walk_batches]),
        np.vstack([walks.samples for walks in walk_batches]),
    )
