"""Split texts into pre-tokens at exactly the same boundaries as tiktoken.

The ``regex`` package may support a newer Unicode version than tiktoken. A newly assigned letter
would be part of the adjacent word in ``regex`` but split off in tiktoken, so such characters are
treated as unassigned when splitting.
"""

import sys
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from gaugeworks.llm.batches import iter_values

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"
_SURROGATES = slice(0xD800, 0xE000)


class PreTokeniser:
    """Splits texts with a regex whose matches must cover every character."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _build_unsupported_char_class()

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Return the pre-tokens of each text as UTF-8 bytes."""
        has_unsupported_chars = iter_values(
            pc.match_substring_regex(texts, self._too_new)
        )
        return [
            pa.array(
                self._masked_words(text) if needs_masking else self._words(text),
                pa.binary(),
            )
            for text, needs_masking in zip(texts, has_unsupported_chars)
        ]

    def _words(self, text: pa.Scalar) -> list[str]:
        return self._pattern.findall(text.as_py(), concurrent=False)

    def _masked_words(self, text: pa.Scalar) -> list[str]:
        masked_tokens = self._words(
            pc.replace_substring_regex(text, self._too_new, _NONCHARACTER)
        )
        original = text.as_py()
        offsets = accumulate(map(len, masked_tokens), initial=0)
        return [original[start:stop] for start, stop in pairwise(offsets)]


@cache
def _build_unsupported_char_class() -> str:
    """Return a character class of the code points assigned in ``regex`` but not in tiktoken."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}]+", "", code_points.tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = set(
        map(
            ord,
            bytes(
                unassigned_encoding.encode_ordinary(assigned_chars + _NONCHARACTER)
            ).decode(),
        )
    )
    range_starts = sorted(code for code in unsupported if code - 1 not in unsupported)
    range_ends = sorted(code for code in unsupported if code + 1 not in unsupported)
    return (
        "["
        + "".join(
            f"{chr(first)}-{chr(last)}" for first, last in zip(range_starts, range_ends)
        )
        + "]"
    )
