"""Tokenize a batch of texts into flat arrays.

A token is a run of letters, a run of digits, or any other single non-whitespace character.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from standpipe.llm.arrays import HASH_MULTIPLIER, changes, lengths_to_offsets

# Token shape codes.
LOWER, TITLE, UPPER, NUMBER, SIGN = range(5)

_SPACE, _NEWLINE, _LETTER, _DIGIT, _OTHER = range(5)
_HASH_POWERS = np.cumprod(np.full(32, HASH_MULTIPLIER))


class Tokens(NamedTuple):
    """Parallel arrays of each token's text index (`row`), span in code points, and features.

    `word` is a hash of the lowercased token, and `stem` is the same hash without a trailing "s".
    `gap` encodes the preceding whitespace: 0 for none, 1 for a space and 2 for the start of a line.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    word: np.ndarray
    stem: np.ndarray

    def marked(self, spans: Sequence[Sequence[tuple[int, int, int]]]) -> np.ndarray:
        """Label each token by the last overlapping (label, start, end) span of its text, or 0."""
        labels = np.zeros(len(self.row), np.uint8)
        bounds = np.searchsorted(self.row, np.arange(len(spans) + 1))
        for low, high, row_spans in zip(bounds, bounds[1:], spans):
            for label, start, end in row_spans:
                first_token = low + np.searchsorted(self.end[low:high], start, "right")
                labels[
                    first_token : low + np.searchsorted(self.start[low:high], end)
                ] = label
        return labels


def tokenize(texts: Sequence[str]) -> Tokens:
    """Return the tokens of all texts, in input order."""
    # A newline before each text separates the texts and ensures every token has a preceding run.
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup, is_upper, lowercase = (
        np.zeros(alphabet[-1] + 1, dtype) for dtype in ("u1", "?", "u8")
    )
    class_lookup[alphabet], is_upper[alphabet], lowercase[alphabet] = zip(
        *map(_get_char_properties, alphabet.tolist())
    )

    classes = class_lookup.take(code_points)
    starts = np.flatnonzero(changes(classes) | (classes == _OTHER))
    lengths = np.diff(starts, append=len(code_points))
    classes = classes[starts]
    hash_terms = lowercase.take(code_points)
    hash_terms *= _HASH_POWERS.take(
        (np.arange(len(code_points)) - starts.repeat(lengths)) & 31
    )
    hashes = np.add.reduceat(hash_terms, starts)

    token_runs = np.flatnonzero(classes > _NEWLINE)
    is_line_start = np.diff(np.cumsum(classes == _NEWLINE)[token_runs], prepend=0) > 0
    gap = np.where(is_line_start, 2, classes[token_runs - 1] == _SPACE).astype(np.uint8)
    start = starts[token_runs]
    end = starts[token_runs] + lengths[token_runs]
    char_class = classes[token_runs]
    word = hashes[token_runs]
    first_char = code_points[start]
    last_char = code_points[end - 1]
    shape = np.select(
        [
            char_class == _OTHER,
            char_class == _DIGIT,
            ~is_upper[first_char],
            is_upper[last_char],
        ],
        [SIGN, NUMBER, LOWER, UPPER],
        TITLE,
    ).astype(np.uint8)
    stem = word - hash_terms[end - 1] * (lowercase[last_char] == ord("s"))
    row = np.arange(len(texts)).repeat(np.diff(np.searchsorted(start, text_starts)))
    return Tokens(
        row, start - text_starts[row], end - text_starts[row], shape, gap, word, stem
    )


def _get_char_properties(point: int) -> tuple[int, bool, int]:
    """Return a code point's character class, whether it is uppercase, and its lowercase code point."""
    character = chr(point)
    if character.isspace():
        char_class = _NEWLINE if character == "\n" else _SPACE
    elif unicodedata.category(character)[0] in "LM":
        char_class = _LETTER
    else:
        char_class = _DIGIT if character.isdecimal() else _OTHER
    return char_class, character.isupper(), ord(character.lower()[0])
