"""Licence detection that matches passages to templates by the Dice coefficient of word bigrams.

For bigram sets A and T, Dice is ``2 |A ∩ T| / (|A| + |T|)``. It can reach a threshold ``t`` only if
``|A ∩ T| >= |T| t / (2 - t)``, so the number of known bigrams in a text bounds the size of the
candidate templates. For most texts this prunes every template. Any remaining candidates are scored
against their best-matching passage, since a licence is usually a small part of a document.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get
from pyspark.sql.pandas.types import from_arrow_type

from gaugeworks.llm.batches import iter_values
from gaugeworks.llm.documents import doc_id, sanitized_text
from gaugeworks.llm.license_templates import default_templates

MIN_DICE = 0.8

# Canonical forms of synonyms used in notices. Stop words map to the empty string.
_WORD_NORMALIZATIONS = {
    **dict.fromkeys(
        ["the", "a", "an", "of", "terms", "version", "v", "identifier"], ""
    ),
    **dict.fromkeys(
        ["licenced", "released", "distributed", "published", "available"], "licensed"
    ),
    **{f"{name}v": name for name in ["gpl", "lgpl", "agpl", "mpl"]},
    **{f"{major}.0": str(major) for major in range(10)},
    "licence": "license",
    "noderivs": "noderivatives",
    "https": "http",
}
_WORD_RE = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
_WORD_CACHE_SIZE = 200_000
_MATCHES_TYPE = pa.list_(
    pa.struct(
        dict(license=pa.string(), dice=pa.float64(), start=pa.int64(), end=pa.int64())
    )
)

Bigram = tuple[str, str]


class LicenseMatch(NamedTuple):
    """A detected licence and the character span that matches its template."""

    license: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences in the full text of each document, in one pass without a shuffle.

    Matching ignores case, punctuation, layout and a few wording variants. Overlapping matches are
    ranked by shared minus differing bigrams, with ties broken by higher Dice and then smaller
    identifier. Rows are scanned independently, and null texts have no matches.

    Args:
        docs: The documents to scan.
        templates: (identifier, text) pairs; defaults to the common licences and notices.
        min_dice: Minimum Dice coefficient for a match.

    Returns:
        One row per input row: ``doc_id``, the best match's ``license`` and ``dice`` (null if there
        is no match), ``n_matches``, and all ``matches``, best first.
    """
    scanner = LicenseScanner(
        default_templates() if templates is None else templates, min_dice
    )

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def license_matches(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.scan, iter_values(texts)), _MATCHES_TYPE)

    best_match = get("matches", 0)
    return docs.select(
        doc_id(), license_matches(sanitized_text()).alias("matches")
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("matches").alias("n_matches"),
        "matches",
    )


class _NormalizationCache(dict):
    """A bounded cache that maps words to their normalised forms."""

    def __missing__(self, word: str) -> str:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        casefolded = unicodedata.normalize("NFKC", word).casefold()
        self[word] = normalised = _WORD_NORMALIZATIONS.get(casefolded, casefolded)
        return normalised


class LicenseScanner:
    """Matches text against licence templates, stored as bigram sets sorted by size."""

    def __init__(
        self, templates: Iterable[tuple[str, str]], min_dice: float = MIN_DICE
    ):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self._min_dice = min_dice
        # Slightly below the exact ratio, so that rounding never prunes a match at the threshold.
        self._least_share = min_dice / (2 - min_dice) * (1 - 1e-9)
        self._normal_forms = _NormalizationCache()
        bigram_sets = {
            (name, frozenset(pairwise(self.words(text)))) for name, text in templates
        }
        self._templates = sorted(
            (pair for pair in bigram_sets if pair[1]), key=lambda pair: len(pair[1])
        )
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        self._known = frozenset().union(*(bigrams for _, bigrams in self._templates))

    def words(self, text: str) -> list[str]:
        """Return the normalised words of a text."""
        return list(
            filter(None, map(self._normal_forms.__getitem__, _WORD_RE.findall(text)))
        )

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return matches in a text, best first, resolving overlaps in favour of the better one."""
        words = self.words(text)
        known_bigrams = self._known.intersection(pairwise(words))
        cutoff_index = bisect_right(self._sizes, len(known_bigrams) / self._least_share)
        candidates = [
            (name, template)
            for name, template in self._templates[:cutoff_index]
            if len(known_bigrams & template) >= self._least_share * len(template)
        ]
        if not candidates:
            return []
        bigrams = list(pairwise(words))
        prev_positions = _find_previous_occurrences(bigrams)
        passages = sorted(
            (-score, -dice, name, first, last)
            for name, template in candidates
            for score, dice, first, last in self._passages(
                bigrams, prev_positions, template
            )
        )
        spans = [
            word.span()
            for word in _WORD_RE.finditer(text)
            if self._normal_forms[word[0]]
        ]
        is_matched = np.zeros(len(words), bool)
        matches = []
        for _, neg_dice, name, first, last in passages:
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                matches.append(
                    LicenseMatch(name, -neg_dice, spans[first][0], spans[last][1])
                )
        return matches

    def _passages(
        self,
        bigrams: list[Bigram],
        prev_positions: np.ndarray,
        template: frozenset[Bigram],
    ) -> Iterable[tuple[int, float, int, int]]:
        """Yield the score, Dice, and first and last word indices of the best match per start."""
        hits = np.fromiter(map(template.__contains__, bigrams), bool, len(bigrams))
        max_size = len(template) / self._least_share
        # Extending left by a hit never lowers Dice, so only try the start of each run of hits.
        for first in np.flatnonzero(hits & ~np.append(False, hits[:-1])):
            # Duplicate bigrams count once, so a passage may be longer than its bigram set size.
            window = slice(first, first + 2 * int(max_size) + 1)
            is_new = prev_positions[window] < first
            size = is_new.cumsum()
            overlap = (is_new & hits[window]).cumsum()
            dice = 2 * overlap / (size + len(template))
            best_index = dice.argmax()
            if dice[best_index] >= self._min_dice:
                score = 3 * overlap[best_index] - size[best_index] - len(template)
                yield int(score), float(dice[best_index]), int(first), int(
                    first + best_index + 1
                )


def _find_previous_occurrences(bigrams: list[Bigram]) -> np.ndarray:
    """Return the position of each bigram's previous occurrence, or -1 if there is none."""
    last_seen = {}
    prev_positions = np.empty(len(bigrams), np.int64)
    for position, bigram in enumerate(bigrams):
        prev_positions[position], last_seen[bigram] = (
            last_seen.get(bigram, -1),
            position,
        )
    return prev_positions
