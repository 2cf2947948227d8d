"""Locality-sensitive hashing (LSH) and exact computation of edit distance between sequences of 64-bit symbols.

The Chakraborty-Goldenberg-Koucký (CGK) embedding is a random walk over a sequence. Each step emits the current symbol,
then advances if a random bit determined by the step and symbol is set. Walks over similar sequences realign after each
edit, so a small edit distance maps to a small Hamming distance, which can be detected by sampling coordinates.
"""

from collections.abc import Sequence

import numpy as np

from flatlens.llm.arrays import mix64

# End-of-sequence sentinel. Walks never advance past it, so it pads the rest of the embedding.
END = np.uint64(0)
_SAMPLED_COORDINATES = 3
_TRIALS = 200
_TRIAL_REPETITIONS = 128


def generate_random_walks(
    symbols: np.ndarray, starts: np.ndarray, length: int, repetitions: int
) -> np.ndarray:
    """Return walk positions indexed by (step, repetition, start), covering ``length`` symbols on average.

    A walk never looks ahead, so it also embeds every shorter window with the same start.
    """
    multipliers = (
        _deterministic_random(0, 2 * length, repetitions) | np.uint64(1)
    ).view(np.int64)[:, :, None]
    walks = np.empty((2 * length, repetitions, len(starts)), np.intp)
    walks[0] = starts
    for step in range(1, 2 * length):
        np.add(
            walks[step - 1],
            symbols.view(np.int64).take(walks[step - 1]) * multipliers[step] < 0,
            out=walks[step],
        )
    return walks


def compute_lsh_keys(
    symbols: np.ndarray,
    walks: np.ndarray,
    walk_indices: np.ndarray,
    length: int,
    repetitions: int,
) -> np.ndarray:
    """Return LSH keys for windows of ``length`` symbols, indexed by (repetition, selected start).

    Each key combines one random coordinate from each third of the window's embedding.
    """
    random_values = _deterministic_random(length, _SAMPLED_COORDINATES, repetitions)[
        :, :, None
    ]
    repetition_idx = np.arange(repetitions)[:, None]
    stratum_offsets = np.arange(_SAMPLED_COORDINATES)[:, None, None] * 2 * length
    steps = (
        stratum_offsets + (random_values % np.uint64(2 * length)).view(np.int64)
    ) // _SAMPLED_COORDINATES
    positions = walks.take(
        (steps * walks.shape[1] + repetition_idx) * walks.shape[2] + walk_indices
    )
    sampled_symbols = np.where(
        positions < walks[0, 0, walk_indices] + length, symbols.take(positions), END
    )
    return ((sampled_symbols + np.uint64(1)) * (random_values | np.uint64(1))).sum(0)


def estimate_repetitions(length: int, num_edits: int, recall: float) -> int:
    """Estimate the LSH repetitions needed for windows ``num_edits`` edits apart to collide with probability ``recall``.

    The embedding's theoretical bound is far too loose to use, so the collision rate is measured on randomly edited
    sequences. The estimate ignores additional collisions from adjacent windows.
    """
    if not num_edits:
        return 1
    rng = np.random.default_rng(num_edits)
    pairs = []
    for _ in range(_TRIALS):
        edited = list(range(length + num_edits))
        for new_symbol in range(-num_edits, 0):
            position, (num_deleted, num_inserted) = (
                rng.integers(length - num_edits),
                ((1, 1), (0, 1), (1, 0))[rng.integers(3)],
            )
            edited[position : position + num_deleted] = [new_symbol] * num_inserted
        pairs += [range(length), edited[:length]]
    symbols = mix64(
        np.array(pairs) + np.repeat(rng.integers(2**62, size=(_TRIALS, 1)), 2, 0)
    )
    symbols = np.pad(symbols, ((0, 0), (0, 1))).ravel()
    sequence_ids = np.arange(2 * _TRIALS)
    walks = generate_random_walks(
        symbols, sequence_ids * (length + 1), length, _TRIAL_REPETITIONS
    )
    keys = compute_lsh_keys(symbols, walks, sequence_ids, length, _TRIAL_REPETITIONS)
    miss_rates = (
        1 - np.maximum((keys[:, ::2] == keys[:, 1::2]).sum(0), 0.5) / _TRIAL_REPETITIONS
    )
    repetitions = 1
    while (miss_rates**repetitions).mean() > 1 - recall:
        repetitions += 1
    return repetitions


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring, and the end index of the first best match.

    Uses Myers' bit-parallel algorithm, which stores a dynamic programming column as bit masks of +1 and -1 deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = 1 << len(pattern) - 1
    column_mask = (1 << len(pattern)) - 1
    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (len(pattern), 0)
    for position, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_bit) - bool(horizontal_neg & last_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        if distance < best_match[0]:
            best_match = distance, position
    return best_match


def _deterministic_random(seed: int, num_rows: int, num_columns: int) -> np.ndarray:
    """Return a matrix of pseudorandom values, each determined only by the seed, row and column."""
    return mix64(
        mix64(np.arange(num_rows)[:, None] + (seed << 32))
        + np.arange(num_columns, dtype=np.uint64)
    )
