"""String expressions for lowercasing and single-pass extraction of regex capture groups."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    translate,
    when,
)

# Match Unicode whitespace, and let the dot match everything except a line feed.
REGEX_FLAGS = "(?Ud)"

_ESCAPE_CLASS_OR_GROUP = re.compile(r"\\.|\[(?:\\.|[^\]\\])*\]|\((?!\?(?!<[A-Za-z]))")


def lower_case(text: Column) -> Column:
    """Convert a string to lowercase.

    Spark's ``lower`` spends seconds building Unicode tables on its first call in each executor,
    so ASCII strings take a fast path through ``translate``.
    """
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), ascii_lower).otherwise(lower(text))


def count_capture_groups(pattern: str) -> int:
    """Count the capture groups in a regex pattern."""
    return _ESCAPE_CLASS_OR_GROUP.findall(pattern).count("(")


def capture(text: Column, pattern: str) -> Column:
    """Match a pattern at the start of a string and return an array with group ``n`` at index ``n``.

    ``regexp_extract`` would run the pattern once per group. This rewrites the string to one group
    per line and splits it, so groups must not contain line feeds. Check the result with
    :func:`matched`, which requires the first line of the input to be non-empty.
    """
    replacement = "".join(
        f"\n${index + 1}" for index in range(count_capture_groups(pattern))
    )
    return split(
        regexp_replace(text, rf"{REGEX_FLAGS}\A(?:{pattern})(?s:.*)", replacement), "\n"
    )


def capture_first(text: Column, pattern: str) -> Column:
    """Apply :func:`capture` to the first match anywhere in a string."""
    return capture(regexp_substr(text, lit(REGEX_FLAGS + pattern)), pattern)


def capture_all(text: Column, pattern: str, skip_pattern: str | None = None) -> Column:
    """Apply :func:`capture` to every non-overlapping match in a string, left to right.

    Where ``pattern`` fails and ``skip_pattern`` matches, the search resumes after the skipped text.
    """
    search_pattern = f"(?:{pattern})|{skip_pattern}" if skip_pattern else pattern
    matches = regexp_extract_all(text, lit(REGEX_FLAGS + search_pattern), 0)
    captured = transform(matches, lambda match: capture(match, pattern))
    return F.filter(captured, matched) if skip_pattern else captured


def matched(groups: Column) -> Column:
    """Check whether a :func:`capture` result represents a successful match."""
    return get(groups, 0).eqNullSafe("")
