"""Collapse consecutive repeats of word sequences of any length in a line."""

import numpy as np

BLOCK_START, BLOCK_END = "<repeat>", "</repeat>"


def fold_repeats(line: str) -> str:
    """Replace each run of identical blocks with a single copy wrapped in repeat markers.

    Scans left to right after the first word, using the shortest repeating block of two or more words.
    """
    first_word, *words = line.split(" ")
    periods = _find_shortest_periods(words)
    parts = [first_word]
    start = 0
    while start < len(words):
        period = periods[start]
        block = words[start : start + max(period, 1)]
        start += len(block)
        while period and words[start : start + period] == block:
            start += period
        text = " " + " ".join(block)
        parts.append(BLOCK_START + text + BLOCK_END if period else text)
    return "".join(parts)


def _find_shortest_periods(words: list[str]) -> list[int]:
    """Return the length of the shortest immediately repeated block at each position, or 0.

    Prefix doubling assigns integer IDs to n-grams of 2, 4, 8 and more words. A repeated block of one
    to two such widths starts with an n-gram that recurs one period later. Unless a shorter block
    repeats, that is one of its next three occurrences. Each width therefore needs only one sort,
    whereas trying every length is quadratic.
    """
    vocab, num_words, width = {}, len(words), 1
    ngram_ids = np.array(
        [vocab.setdefault(word, len(vocab)) for word in words], np.int64
    )
    periods = np.zeros(num_words, np.int64)
    while 4 * width <= num_words:
        _, ngram_ids = np.unique(
            ngram_ids[:-width] * num_words + ngram_ids[width:], return_inverse=True
        )
        order = np.argsort(ngram_ids, kind="stable")
        width = 2 * width
        for step in (1, 2, 3):
            left, right = order[:-step], order[step:]
            period = right - left
            suffix = right + period - width
            is_candidate = (
                (period // width == 1)
                & (suffix < len(ngram_ids))
                & (periods[left] == 0)
            )
            left = left[is_candidate]
            right = right[is_candidate]
            suffix = suffix[is_candidate]
            is_repeat = (ngram_ids[left] == ngram_ids[right]) & (
                ngram_ids[right - width] == ngram_ids[suffix]
            )
            periods[left[is_repeat]] = (right - left)[is_repeat]
    return periods.tolist()
