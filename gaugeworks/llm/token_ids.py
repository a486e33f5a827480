"""Token ids of whole texts by the ``tokenizers`` library, for use inside a task."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeworks.llm.batches import (
    get_binary_buffers,
    build_binary_array,
    iter_values,
    offsets,
    concat_ranges,
)

# The cache of words has 2 ** 22 places and room for 2 ** 23 ids, 128 MB in all.
CACHE_BITS = 22
CACHED_IDS = 2**23

# The steps of the public word-end vocabularies. None of them looks across white space.
_WORD_SEPARABLE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")
# Those steps keep a run of these letters in one piece and respell it letter by letter.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_word_separable(definition: str) -> bool:
    """Tell whether a tokenizer gives a text the ids of its words, one word after the other."""
    settings = json.loads(definition)
    steps = [
        *(settings["normalizer"] or {}).get("normalizers", []),
        *(settings["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added = [token["content"] for token in settings["added_tokens"]]
    return steps == _WORD_SEPARABLE_STEPS and all(map(_SPECIAL_TOKEN.fullmatch, added))


class TextEncoder:
    """Encodes UTF-8 texts without adding special tokens.

    A word-wise tokenizer is asked only for the words that aren't in a cache, and runs of letters go
    straight to its model. That is many times as fast as encoding whole texts, as others need.
    """

    def __init__(self, definition: str, word_wise: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_wise = word_wise
        letters = (
            re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
            if word_wise
            else []
        )
        self._spelling = {ord(letter): self._respelled(letter) for letter in letters}
        # Each place holds the two halves of a word's key, and the start and length of its ids.
        self._cache = np.zeros((2**CACHE_BITS, 3), np.uint64)
        self._ids = np.empty(CACHED_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts in one array, and the offsets of the texts in it."""
        if not self._word_wise:
            encode = self._tokenizer.encode
            whole = (
                encode(text.decode(), add_special_tokens=False)
                for text in iter_values(texts)
            )
            lists = pa.array(
                (encoding.ids for encoding in whole), pa.large_list(pa.uint32())
            )
            return lists.values.to_numpy(), lists.offsets.to_numpy()
        data, bounds = get_binary_buffers(texts)
        cuts = _find_word_boundaries(data, bounds)
        starts, lengths = self._look_up(data, cuts)
        return (
            self._ids[concat_ranges(starts, lengths)],
            offsets(lengths)[np.searchsorted(cuts, bounds)],
        )

    def _look_up(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return where the ids of each word lie, after encoding the words that the cache lacks."""
        if self._used > CACHED_IDS:
            self._cache[:] = self._used = 0
        low, high = _keys(data, cuts)
        places = (low * _FIBONACCI_MULTIPLIER + high) * _FIBONACCI_MULTIPLIER >> (
            64 - CACHE_BITS
        )
        found = self._cache.take(places.view(np.int64), axis=0)
        is_long = np.diff(cuts) > _KEY_BYTES
        missed = np.flatnonzero((found[:, 0] != low) | (found[:, 1] != high) | is_long)
        words = (
            build_binary_array(data, cuts)
            .view(pa.string())
            .take(missed)
            .dictionary_encode()
        )
        spans = self._store(self._encode_words(words.dictionary))[
            words.indices.to_numpy()
        ]
        found[missed] = np.column_stack([low[missed], high[missed], spans])
        self._cache[places[missed]] = found[missed]
        spans = found[:, 2].astype(np.int64)
        return spans >> 32, spans & 0xFFFFFFFF

    def _store(self, lists: pa.Array) -> np.ndarray:
        """Keep lists of ids, and return the start and length of each in one number."""
        bounds = self._used + lists.offsets.to_numpy().astype(np.uint64)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, int(bounds[-1]))
        self._ids[self._used : bounds[-1]], self._used = lists.values, int(bounds[-1])
        return bounds[:-1] << 32 | np.diff(bounds)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, rf"^[ \n]?{_LETTER}+$")
        by_kind = [
            self._encode_any(words.filter(pc.invert(is_plain)).to_pylist()),
            self._encode_letters(words.filter(is_plain).to_numpy(zero_copy_only=False)),
        ]
        return pa.concat_arrays(by_kind).take(
            np.argsort(pc.sort_indices(is_plain).to_numpy())
        )

    def _encode_any(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            offsets(lengths), np.array(encoding.ids, np.uint32)
        )

    def _encode_letters(self, words: np.ndarray) -> pa.Array:
        merge = self._tokenizer.model.tokenize
        ids = []
        ends = [0]
        for word in " ".join(words).translate(self._spelling).split():
            ids += [token.id for token in merge(word)]
            ends.append(len(ids))
        return pa.ListArray.from_arrays(np.array(ends), np.array(ids, np.uint32))

    def _respelled(self, letter: str) -> str:
        normal = self._tokenizer.normalizer.normalize_str(letter)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cut between texts, before blanks and line feeds, and before punctuation after A to Z."""
    low = np.flatnonzero(data < ord("0"))
    follows_letter = (data[low - 1] | 0x20) - ord("a") < 26
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[low[(data[low] == ord(" ")) | (data[low] == ord("\n")) | follows_letter]] = (
        True
    )
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)


def _keys(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two numbers per word, which spell out its length and its first 15 bytes."""
    eights = np.ndarray(len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=1)
    starts = cuts[:-1]
    lengths = np.diff(cuts).clip(max=_KEY_BYTES + 1)
    low = eights[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
    high = eights[starts + 8] & _LOW_BYTE_MASKS[(lengths - 8).clip(0, 7)]
    return low, high << 8 | lengths.view(np.uint64)
