"""Normalize leetspeak, spaced-out words and repeated characters with a noisy-channel model.

Each character has a few candidate decodings: keep it, replace it with a lookalike letter, or drop it. Each candidate
has a channel cost for the obfuscation it implies. Viterbi finds the most likely path through this lattice under a
character trigram model of the corpus. Costs are negative natural log probabilities.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.arrays import list_array, sizes_to_offsets, offsets_to_segment_ids
from flatlens.llm.columns import map_texts, iter_text_blocks, sanitized_text
from flatlens.llm.words import (
    EncodedWords,
    to_code_points,
    dictionary_encode_words,
    from_code_points,
    split_on_whitespace,
)

# The letters that each digit or symbol can represent in leetspeak.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}
_KEEP, _DROP, _READINGS = 0, 3, 4
_SUBSTITUTION_COST = 1.5
_PUNCT_BEFORE_LETTER_COST = 10.0
_DIGIT_AMONG_LETTERS_COST = 5.0
_SPACED_WORD_BREAK_COST = 2.5
_INSERTED_PUNCT_COST = 5.0
_DOUBLED_LETTER_COST = 8.0

# Language model alphabet: 0 for a word boundary, a to z, and 37 buckets shared by all other letters.
_ALPHABET_SIZE = 64
# Longer runs without whitespace are decoded in chunks of this size, with no context carried between chunks.
_LATTICE_SIZE = 256


class Lattice(NamedTuple):
    """Candidate decodings and their costs for each character in a batch of space-terminated tokens."""

    readings: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray
    looks_disguised: np.ndarray


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a Witten-Bell smoothed trigram model and return the cost of each symbol given the previous two.

    Tokens that look obfuscated are excluded so that common obfuscations are not learned as normal text. Each task
    emits one table of at most 262,144 counts, regardless of partition size.
    """
    partition_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        _count_trigrams, "trigram long, count long"
    )
    totals = partition_counts.groupBy("trigram").agg(F.sum("count")).toArrow()
    counts = np.zeros(_ALPHABET_SIZE**3)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    trigrams = counts.reshape(_ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE)
    probabilities = 1 / _ALPHABET_SIZE
    for ngram_counts in (trigrams.sum((0, 1)), trigrams.sum(0), trigrams):
        num_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_successors * probabilities) / (
            ngram_counts.sum(-1, keepdims=True) + num_successors
        )
    costs = -np.log(probabilities).reshape(-1, _ALPHABET_SIZE).astype(np.float32)
    costs[0, 0] = 0
    return costs


def deobfuscate(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column of deobfuscated, lowercased, single-spaced text. Nulls become empty strings."""

    def restore_texts(texts: pa.Array) -> pa.Array:
        tokens = restore_tokens(model, texts)
        return pc.binary_join(
            list_array(
                tokens.vocabulary.cast(pa.string()).take(tokens.ids), tokens.offsets
            ),
            " ",
        )

    return documents.withColumn("restored", map_texts(restore_texts, "string"))


def restore_tokens(model: np.ndarray, texts: pa.Array) -> EncodedWords:
    """Tokenize a block of texts and return the deobfuscated tokens."""
    tokens = _tokenize(texts)
    lattice = build_lattice(tokens.vocabulary)
    best_candidates = viterbi(model, lattice)
    keep_mask = best_candidates != _DROP
    keep_mask[lattice.offsets[1:] - 1] = False
    code_points = lattice.readings[
        np.flatnonzero(keep_mask), best_candidates[keep_mask]
    ]
    return tokens._replace(
        vocabulary=from_code_points(
            code_points, sizes_to_offsets(keep_mask)[lattice.offsets]
        )
    )


def build_lattice(tokens: pa.Array) -> Lattice:
    """Build the candidate decodings for each character. Tokens without letters, such as numbers, are left unchanged."""
    code_points, offsets = to_code_points(pc.utf8_lower(tokens))
    code_points = np.insert(code_points, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    lookalikes = (
        np.array(
            [LOOKALIKES.get(chr(code_point), "") for code_point in range(129)], "U2"
        )
        .view(np.int32)
        .reshape(-1, 2)
    )
    is_letter = _is_letter(code_points)
    starts = offsets[:-1]
    is_editable = np.repeat(np.logical_or.reduceat(is_letter, starts), np.diff(offsets))
    is_editable[offsets[1:] - 1] = False
    is_lookalike = is_editable & (lookalikes[:, 0] > 0).take(code_points, mode="clip")
    is_word_char = is_letter | is_lookalike
    is_separator = (
        is_editable
        & ~is_word_char
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )
    is_letter_spacing = (
        is_separator & ~np.roll(is_word_char, 2) & ~np.roll(is_letter, -2)
    )
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

    candidates = np.zeros((len(code_points), _READINGS), np.int32)
    costs = np.full(candidates.shape, np.inf, np.float32)
    candidates[:, _KEEP], costs[:, _KEEP] = code_points, 0
    candidates[is_lookalike, 1:_DROP] = lookalikes[code_points[is_lookalike]]
    costs[is_lookalike, 1:_DROP] = np.where(
        lookalikes[code_points[is_lookalike]] > 0, _SUBSTITUTION_COST, np.inf
    )
    costs[
        is_lookalike & (code_points >= ord("0")) & (code_points <= ord("9")), _KEEP
    ] = _DIGIT_AMONG_LETTERS_COST
    costs[is_lookalike & np.roll(is_letter | is_letter_spacing, -1), _KEEP] = (
        _PUNCT_BEFORE_LETTER_COST
    )
    costs[is_separator, _DROP], costs[is_repeat, _DROP] = (
        _INSERTED_PUNCT_COST,
        _DOUBLED_LETTER_COST,
    )
    costs[is_letter_spacing | is_elongated, _DROP], costs[is_letter_spacing, _KEEP] = (
        0,
        _SPACED_WORD_BREAK_COST,
    )
    looks_obfuscated = (costs[:, _KEEP] > 0) | (is_elongated & is_letter)
    return Lattice(
        candidates, costs, offsets, np.logical_or.reduceat(looks_obfuscated, starts)
    )


def viterbi(model: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Return each character's candidate index on the minimum-cost path through its token.

    All ambiguous tokens are decoded together, one character per step. Among a token's paths that end in the same two
    symbols, only the lowest-cost one is kept.
    """
    num_chars = len(lattice.costs)
    chunk_starts = np.flatnonzero(
        (
            np.arange(num_chars)
            - lattice.offsets[offsets_to_segment_ids(lattice.offsets)]
        )
        % _LATTICE_SIZE
        == 0
    )
    is_chunk_end = np.zeros(num_chars, bool)
    is_chunk_end[chunk_starts - 1] = True
    is_ambiguous = np.isfinite(np.minimum(lattice.costs[:, 1], lattice.costs[:, _DROP]))
    position = chunk_starts[np.logical_or.reduceat(is_ambiguous, chunk_starts)]
    context = np.zeros(len(position), np.int64)
    cost = np.zeros(len(position))
    path = np.arange(len(position))
    steps = []
    while len(position):
        source, candidate = np.nonzero(np.isfinite(lattice.costs[position]))
        position = position[source]
        context = context[source]
        symbol = code_points_to_symbols(lattice.readings[position, candidate])
        is_dropped = candidate == _DROP
        cost = (
            cost[source]
            + lattice.costs[position, candidate]
            + np.where(is_dropped, 0, model[context, symbol])
        )
        context = (
            np.where(
                is_dropped,
                context,
                (context % _ALPHABET_SIZE * _ALPHABET_SIZE + symbol) * (symbol > 0),
            )
            * ~is_chunk_end[position]
        )
        state = position * _ALPHABET_SIZE**2 + context
        order = np.lexsort((cost, state))
        best = order[np.diff(state[order], prepend=-1) != 0]
        steps.append((path[source[best]], position[best], candidate[best]))
        path = np.flatnonzero(~is_chunk_end[position[best]])
        position = position[best[path]] + 1
        context = context[best[path]]
        cost = cost[best[path]]

    best_candidates = np.full(num_chars, _KEEP)
    for backpointers, position, candidate in reversed(steps):
        path = np.concatenate([path, np.flatnonzero(is_chunk_end[position])])
        best_candidates[position[path]] = candidate[path]
        path = backpointers[path]
    return best_candidates


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to language model symbols."""
    return np.where(
        code_points < 128,
        code_points - ord("a") + 1,
        27 + code_points % (_ALPHABET_SIZE - 27),
    ) * _is_letter(code_points)


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    return np.char.isalpha(np.ascontiguousarray(code_points).view("U1"))


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split on whitespace, keeping spaced-out words (three or more single-spaced characters) as one token."""
    spans = split_on_whitespace(texts)
    words = dictionary_encode_words(spans)
    vocab_is_single_char = pc.match_substring_regex(
        words.vocabulary, r"^\pP?[\pL\pN!$+@|]\pP*$"
    ).to_numpy(zero_copy_only=False)
    is_single_char = vocab_is_single_char[words.ids]
    joins_previous = np.zeros(len(words.ids) + 1, bool)
    joins_previous[1:-1] = (
        is_single_char[1:]
        & is_single_char[:-1]
        & (spans.starts[1:] == spans.stops[:-1] + 1)
    )
    joins_previous[spans.offsets] = False
    joins_previous &= np.roll(joins_previous, 1) | np.roll(joins_previous, -1)
    is_run_start = joins_previous[1:] & ~joins_previous[:-1]
    is_run_end = joins_previous[:-1] & ~joins_previous[1:]
    spaced_words = dictionary_encode_words(
        spans._replace(starts=spans.starts[is_run_start], stops=spans.stops[is_run_end])
    )
    ids = words.ids.copy()
    ids[is_run_start] = spaced_words.ids + len(words.vocabulary)
    vocabulary = pa.concat_arrays(
        [
            words.vocabulary,
            pc.replace_substring_regex(spaced_words.vocabulary, r"[\t-\r]", " "),
        ]
    )
    return EncodedWords(
        vocabulary,
        ids[~joins_previous[:-1]],
        sizes_to_offsets(~joins_previous[:-1])[spans.offsets],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALPHABET_SIZE**3)
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            tokens = _tokenize(batch["text"][block])
            lattice = build_lattice(tokens.vocabulary)
            token_counts = (
                np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
                * ~lattice.looks_disguised
            )
            symbols = code_points_to_symbols(lattice.readings[:, _KEEP])
            prev_symbols = np.roll(symbols, 1)
            trigrams = (
                np.roll(symbols, 2) * (prev_symbols > 0) * _ALPHABET_SIZE + prev_symbols
            ) * _ALPHABET_SIZE + symbols
            counts += np.bincount(
                trigrams, np.repeat(token_counts, np.diff(lattice.offsets)), len(counts)
            )
    observed_trigrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {
            "trigram": observed_trigrams,
            "count": counts[observed_trigrams].astype(np.int64),
        }
    )
