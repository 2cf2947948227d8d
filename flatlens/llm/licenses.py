"""Detect license notices and SPDX tags in text, and score how much they restrict reuse.

A single Aho-Corasick pass over the normalized text finds all notice phrases and tags. The expression after each tag is
parsed with the shunting-yard algorithm. The score is a screening aid and not legal advice.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlens.llm.columns import map_texts, with_struct_fields
from flatlens.llm.words import as_bytes

# Maps each notice phrase to its license family.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc0 1 0": "cc0",
    "released into the public domain": "unlicense",
}

# Restriction score per family, from 0 (unrestricted) to 1 (no reuse). SPDX identifiers are matched by family prefix.
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd"], 0.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache"], 0.1),
    "cc-by": 0.2,
    **dict.fromkeys(["mpl", "epl", "lgpl"], 0.4),
    **dict.fromkeys(["cc-by-sa", "gpl"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "unknown"], 0.8),
    "reserved": 1.0,
}
_EXCEPTION_DISCOUNT = 0.75
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

_SPDX_TAG = "spdx license identifier"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_AFTER_TAG = re.compile(rb"[ \t:=\"']*([\w.+:() \t-]*)")
_TOKEN = re.compile(r"[()]|\w(?:[\w.:-]*\w)?\+?")

_RESULT_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "expressions array<string>, labels array<string>, score double"
)
_RESULT_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


class LicenseTerms(NamedTuple):
    """An evaluated license expression: its text, its license families and the score of its least restrictive option."""

    expression: str
    labels: frozenset[str]
    restriction: float


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = LICENSE_PHRASES
) -> DataFrame:
    """Add ``n_words``, ``notices``, SPDX ``expressions``, sorted license ``labels`` and a restriction ``score``.

    A word is a run of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for ASCII only.
    Each phrase match is reported as a notice with the zero-based index of its first word. All notices and tags apply,
    so the score is the maximum of their ``RESTRICTION_SCORES``, ignoring phrases nested in a longer match. Unparseable
    tags are labeled ``unknown``. Null or empty text has no words and scores 0. Rows are scanned independently.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, _SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_pad_with_spaces(words), (len(words), phrase, label))
    automaton.make_automaton()

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(automaton, text) for text in as_bytes(texts)],
            _RESULT_ARROW_TYPE,
        )

    return with_struct_fields(documents, map_texts(scan_block, _RESULT_SCHEMA))


def evaluate_expression(text: str) -> LicenseTerms:
    """Evaluate the SPDX expression at the start of ``text``, or raise ``ValueError`` if it is invalid.

    ``WITH`` has the highest precedence and discounts its license's score. ``AND`` takes the maximum score of its
    operands and ``OR`` takes the minimum.
    """
    tokens = _tokenize_leading_expression(text)
    labels, operands = set(), []

    def resolve_operand(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        labels.add(family := _get_license_family(operand))
        return RESTRICTION_SCORES[family]

    for token in _to_postfix(tokens):
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "WITH":
            operands.append(
                (max if token == "AND" else min)(
                    resolve_operand(left), resolve_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            operands.append(resolve_operand(left) * _EXCEPTION_DISCOUNT)
        else:
            raise ValueError(f"WITH joins one licence and one exception: {text!r}")
    restriction = resolve_operand(operands.pop())
    return LicenseTerms(
        " ".join(tokens).replace("( ", "(").replace(" )", ")"),
        frozenset(labels),
        restriction,
    )


def _tokenize_leading_expression(text: str) -> list[str]:
    """Tokenize until operands and operators stop alternating, since prose may follow on the same line."""
    tokens, depth, expects_operand = [], 0, True
    for token in _TOKEN.findall(text):
        is_operator = token.upper() in _PRECEDENCE
        if expects_operand == (is_operator or token == ")") or (
            token == ")" and not depth
        ):
            break
        tokens.append(token.upper() if is_operator else token)
        depth += (token == "(") - (token == ")")
        expects_operand = is_operator or token == "("
    if expects_operand or depth:
        raise ValueError(f"Incomplete licence expression: {text!r}")
    return tokens


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm. Operators are left-associative."""
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return output + operator_stack[::-1]


def _get_license_family(identifier: str) -> str:
    name = identifier.lower().rstrip("+") + "-"
    return max(
        (family for family in RESTRICTION_SCORES if name.startswith(family + "-")),
        key=len,
        default="unknown",
    )


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with spaces, pad both ends with a space, and decode as Latin-1 to get one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    haystack = _pad_with_spaces(words)
    matches = []
    tag_word_indices = []
    prev_end = words_before = 0
    for end, (length, phrase, label) in automaton.iter(haystack):
        words_before = words_before + haystack.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_word_indices.append(words_before - 1)
        else:
            matches.append((words_before - length, -length, phrase, label))
    matches.sort()

    labels = set()
    scores = [0.0]
    expressions = []
    max_end = 0
    for first_word, negative_length, _, label in matches:
        labels.add(label)
        if first_word - negative_length > max_end:
            max_end = first_word - negative_length
            scores.append(RESTRICTION_SCORES.get(label, RESTRICTION_SCORES["unknown"]))
    word_ends = (
        [word.end() for word in _WORD.finditer(normalized)] if tag_word_indices else []
    )
    tag_ends = [word_ends[index] for index in tag_word_indices]
    for start, stop in zip(tag_ends, [*tag_ends[1:], len(text)]):
        try:
            terms = evaluate_expression(_AFTER_TAG.match(text, start, stop)[1].decode())
            expressions.append(terms.expression)
        except ValueError:
            terms = LicenseTerms(
                "", frozenset(["unknown"]), RESTRICTION_SCORES["unknown"]
            )
        labels |= terms.labels
        scores.append(terms.restriction)
    notices = [(first_word, phrase, label) for first_word, _, phrase, label in matches]
    return len(words), notices, expressions, sorted(labels), max(scores)
