"""Text statistics (counts and ratios) used as features by the quality models.

Words are split on ASCII whitespace and lines on line feeds. Null is treated as empty, and all
counts and ratios of an empty text are zero.
"""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gaugeworks.llm.batches import iter_values
from gaugeworks.llm.documents import text_bytes

# Byte values included in each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(string.punctuation.encode()),
    "n_stops": set(b"."),
    "n_exclamations": set(b"!?"),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    int,
)


class TextCounts(NamedTuple):
    """Word, line and character counts for a text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram, including its first occurrence.
    """

    n_words: int
    n_distinct_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    n_stops: int
    n_exclamations: int


# Each ratio's numerator and denominator.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
}
FEATURES = ("length", *_RATIOS)


def compute_text_counts(texts: pa.Array) -> TextCounts:
    """Compute counts for a batch of UTF-8 texts; each field of the result is an array."""
    rows = np.array([_compute_counts(text) for text in iter_values(texts)], np.int64)
    return TextCounts(*rows.reshape(-1, len(TextCounts._fields)).T)


def build_feature_matrix(counts: TextCounts) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, transformed with ``log(1 + x)`` to reduce skew."""
    ratios = [
        getattr(counts, numerator) / np.maximum(getattr(counts, denominator), 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return np.log1p(np.column_stack([counts.n_words, *ratios]))


def features() -> Column:
    """Return the ``FEATURES`` of ``text`` as an array column."""

    @arrow_udf("array<double>")
    def text_features(texts: pa.Array) -> pa.Array:
        values = build_feature_matrix(compute_text_counts(texts)).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values
        )

    return text_features(text_bytes()).alias("features")


def _compute_counts(text: bytes) -> TextCounts:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return TextCounts(
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ).tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
