"""Keyed pseudonymization: surrogates that preserve an entity's type, gender, script and format."""

import hmac
import re
import string
import unicodedata
from collections.abc import Iterable
from datetime import date
from functools import lru_cache
from itertools import cycle
from random import Random

from gaugeworks.llm.entities import (
    DATE_ORDER_BY_SEPARATOR,
    GIVEN_NAMES,
    STREET_SUFFIXES,
    STREET_WORDS,
    iban_remainder,
    is_bare_stem,
    luhn_remainder,
)

# After this many collisions a format is considered exhausted, and each retry adds one character.
EXACT_FORMAT_ATTEMPTS = 4
# A corpus may use every value of these low-cardinality kinds, so permute them to avoid collisions.
PERMUTED_KINDS = ["given_name", "birth_date"]

# Consonants and vowels used to generate words in each script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bcdfghklmnprstvw", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
_HEX_DIGITS = "0123456789abcdef"
_STREET_PART = re.compile(rf"[0-9]+|[^\W\d]+?(?=(?:{'|'.join(STREET_SUFFIXES)})?\b)")


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a surrogate for a value that cannot be predicted or reversed without the key."""
    if kind == "given_name":
        return _keyed_permutation(
            key, next(names for names in GIVEN_NAMES.values() if value in names)
        )[value]
    if kind == "birth_date":
        return _permute_days(key, int(value[:4]))[value]
    rng = Random(_hmac_digest(key, kind, value, str(attempt)))
    extra_length = max(0, attempt + 1 - EXACT_FORMAT_ATTEMPTS)
    if kind == "ipv4":
        return _generate_ip_address(value, rng, extra_length)
    if kind == "street":
        return _STREET_PART.sub(
            lambda match: _generate_street_part(match[0], rng, extra_length), value
        )
    if kind == "email":
        prefix, dot, tld = value.rpartition(".")
        return _randomize_characters("a" * extra_length + prefix, rng) + dot + tld
    value += next(filter(str.isalnum, reversed(value))) * extra_length
    if kind == "surname":
        return _generate_stem(value, rng)
    if kind == "card":
        body = value[0] + _randomize_characters(value[1:-1], rng)
        return body + str(-luhn_remainder(body + "0") % 10)
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(value[4:], rng)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind in ("phone", "national_id"):
        first_digit = "0" if value[0] == "0" else rng.choice("2345678")
        return first_digit + _randomize_characters(value[1:], rng)
    if kind == "ipv6":
        return value[0] + _randomize_hex(value[1:], rng)
    if not set(value.lower()) <= set(_HEX_DIGITS):
        return _randomize_characters(value, rng)
    digits = _randomize_hex(value, rng)
    return digits.upper() if value.isupper() else digits


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators and casing of the mention it replaces."""
    if kind in ("given_name", "surname"):
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind == "street":
        word_pairs = zip(mention.split(), surrogate.split())
        return " ".join(
            new.capitalize() if old[0].isupper() else new for old, new in word_pairs
        )
    if kind == "birth_date":
        separator = next(filter(mention.__contains__, DATE_ORDER_BY_SEPARATOR))
        return separator.join(
            map(
                dict(zip("Ymd", surrogate.split("-"))).get,
                DATE_ORDER_BY_SEPARATOR[separator],
            )
        )
    if kind in ("email", "ipv4", "ipv6"):
        template = mention.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(template, surrogate)
        )
    new_chars = iter(surrogate.upper() if kind == "iban" else surrogate)
    return "".join(
        [next(new_chars) if old.isalnum() else old for old in mention]
    ) + "".join(new_chars)


def _hmac_digest(key: bytes, *parts: str) -> bytes:
    return hmac.digest(key, "\0".join(parts).encode(), "sha256")


def _keyed_permutation(key: bytes, values: Iterable[str]) -> dict[str, str]:
    """Map each value to its predecessor in HMAC order, avoiding fixed points and collisions."""
    shuffled = sorted(values, key=lambda item: _hmac_digest(key, item))
    return {value: shuffled[index - 1] for index, value in enumerate(shuffled)}


@lru_cache(maxsize=256)
def _permute_days(key: bytes, year: int) -> dict[str, str]:
    """Permute the dates within a year, which approximately preserves a person's age."""
    days = range(date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1)
    return _keyed_permutation(key, (date.fromordinal(day).isoformat() for day in days))


def _generate_street_part(part: str, rng: Random, extra_length: int) -> str:
    if part.isdigit():
        return rng.choice("123456789") + _randomize_characters(
            part[1:] + "0" * extra_length, rng
        )
    return part if part in STREET_WORDS else _generate_pronounceable(part, rng)


def _generate_ip_address(value: str, rng: Random, extra_attempts: int) -> str:
    """Generate an address with the same digits per octet, falling back to any IPv4, then IPv6."""
    if extra_attempts > EXACT_FORMAT_ATTEMPTS:
        return "2001:db8::" + _randomize_hex("0000:0000:0000:0000", rng)
    bounds_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    octet_bounds = [
        (1, 254) if extra_attempts else bounds_by_width[len(octet)]
        for octet in value.split(".")
    ]
    return ".".join(str(rng.randint(*bounds)) for bounds in octet_bounds)


def _generate_stem(value: str, rng: Random) -> str:
    """Generate a word that can't be mistaken for a given name or another stem plus a suffix."""
    while not is_bare_stem(word := _generate_pronounceable(value, rng)):
        pass
    return word


def _generate_pronounceable(value: str, rng: Random) -> str:
    letter_groups = _LETTERS_BY_SCRIPT.get(_get_unicode_script(value[0]))
    if not letter_groups:
        return _randomize_characters(value, rng)
    return "".join(
        rng.choice(choices) for _, choices in zip(value, cycle(letter_groups))
    )


def _randomize_hex(value: str, rng: Random) -> str:
    return "".join(
        rng.choice(_HEX_DIGITS) if char.isalnum() else char for char in value
    )


def _randomize_characters(value: str, rng: Random) -> str:
    return "".join(rng.choice(_get_alphabet(char)) for char in value)


def _get_alphabet(char: str) -> str:
    """Return the digits or letters of the same script and case, or ``char`` if not alphanumeric."""
    if not char.isalnum():
        return char
    if char in string.digits:
        return string.digits
    script = _get_unicode_script(char)
    category = unicodedata.category(char)
    if script in _LETTERS_BY_SCRIPT:
        letters = "".join(_LETTERS_BY_SCRIPT[script])
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        c
        for c in block
        if unicodedata.category(c) == category and _get_unicode_script(c) == script
    )


def _get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
