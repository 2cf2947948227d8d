"""Load a SentencePiece BPE model file into the arrays used for encoding and decoding."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max

# Field numbers and enum values from SentencePiece's public protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE = 2


class PieceModel(NamedTuple):
    """A BPE vocabulary and merge table. ``SPACE_MARK`` is stored as a plain space throughout.

    ``pairs`` holds the sorted keys ``left * vocab_size + right`` of all id pairs whose texts concatenate to a piece.
    ``merged`` and ``ranks`` give that piece's id and merge priority. ``ranks`` ends with a ``NO_MERGE`` sentinel for
    index -1.
    """

    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    surfaces: pa.Array
    opening_surfaces: pa.Array
    is_control: np.ndarray
    dummy_prefix: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for unsupported models."""
    fields = list(_fields(Path(path).read_bytes()))
    specs = {
        field_number: dict(_fields(value))
        for field_number, value in fields
        if field_number != _PIECES
    }
    trainer = specs.get(_TRAINER, {})
    normalizer = specs.get(_NORMALIZER, {})
    pieces = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == _NORMAL
    }
    requirements = {
        "be a BPE model": trainer.get(_MODEL_TYPE) == _BPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK) and kinds.count(_BYTE) == 256,
        "map no characters": not normalizer.get(_CHARACTER_MAP)
        and not specs.get(_DENORMALIZER),
        "keep and mark every space": not normalizer.get(_SQUEEZE_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "put spaces first": not trainer.get(_SPACE_AS_SUFFIX)
        and not any(" " in text.lstrip(" ") for text in vocab),
        "have a piece for each character of its pieces": set("".join(vocab))
        <= vocab.keys(),
        "have no user-defined or unused pieces": set(kinds)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} is not supported: it must {' and '.join(unmet)}.")

    id_by_code_point = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    character_ids = np.full(max(id_by_code_point) + 2, -1, np.int32)
    character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
    merges = sorted(
        (vocab[text[:split]] * len(pieces) + vocab[text[split:]], piece_id)
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    )
    pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    # Pieces with equal scores share a rank; ties are broken by merging the leftmost pair first.
    ranks = np.append(
        np.unique(-scores, return_inverse=True)[1][merged], NO_MERGE
    ).astype(np.int32)

    special_surfaces = {
        _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        _CONTROL: b"",
    }
    surfaces = [
        (
            bytes.fromhex(text[3:5])
            if kind == _BYTE
            else special_surfaces.get(kind, text.encode())
        )
        for text, kind in zip(texts, kinds)
    ]
    byte_ids = sorted(
        (piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE),
        key=surfaces.__getitem__,
    )
    dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, 1))
    opening_surfaces = [
        surface.removeprefix(b" ") if dummy_prefix and kind == _NORMAL else surface
        for surface, kind in zip(surfaces, kinds)
    ]
    return PieceModel(
        character_ids,
        np.array(byte_ids, np.int32),
        pairs,
        merged.astype(np.int32),
        ranks,
        pa.array(surfaces),
        pa.array(opening_surfaces),
        np.array(kinds) == _CONTROL,
        dummy_prefix,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            value, has_more = (
                value | (message[offset] & 0x7F) << shift,
                message[offset] > 0x7F,
            )
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
