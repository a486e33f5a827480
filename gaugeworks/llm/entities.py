"""PII and credential detection using regular expressions, checksums and name lists.

A person is detected as a title or known given name followed by a capitalised word. The words of a
detected name are then matched everywhere else in the same text. A street address requires a house
number and a street type, and a date only matches after a date-of-birth keyword.
All patterns run in linear time.
"""

import ipaddress
import re
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import regex

# Common given names that aren't also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda andrea angela anna barbara camille carmen catherine chloé
        claudia elena elizabeth emily emma hannah helen ingrid isabel jane jennifer jessica julia
        karen katharina laura linda lisa lucía margaret maria marie mary maría monika nancy nathalie
        olivia patricia petra sabine sarah sofia sophie susan sylvie ursula""".split(),
    (
        "latin",
        "male",
    ): """alejandro andreas andrew anthony antonio carlos charles christopher daniel
        david edward françois george hans henry jacques james javier john joseph josé juan jürgen
        kevin klaus louis luis manuel matthew michael miguel nicolas pablo paul pedro peter philippe
        pierre richard robert stefan steven thomas william wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил павел сергей юрий".split(),
    (
        "greek",
        "female",
    ): "άννα βασιλική γεωργία ειρήνη ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "ανδρέας γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος πέτρος".split(),
}
_KNOWN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
# Honorifics: abbreviated, spelled out, and those that follow a name in Han characters.
_SHORT_TITLES = "Mr Mrs Ms Mx Dr Prof Mme Mlle Sr Sra Srta".split()
_FULL_TITLES = "Herr Herrn Frau Monsieur Madame Señor Señora".split()
_HAN_TITLES = ["先生", "女士", "小姐", "さん"]

# Street types that follow, precede or are suffixed to the street name, and linking particles.
_TRAILING_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Lane Boulevard Blvd Drive Terrace".split()
)
_LEADING_STREET_TYPES = "rue avenue boulevard impasse calle avenida paseo".split()
STREET_SUFFIXES = "straße strasse gasse allee".split()
_STREET_PARTICLES = "de du des del la le las los".split()
STREET_WORDS = frozenset(
    map(
        str.lower,
        _TRAILING_STREET_TYPES
        + _LEADING_STREET_TYPES
        + STREET_SUFFIXES
        + _STREET_PARTICLES,
    )
)
_BIRTH_KEYWORD_PATTERN = (
    "born|DOB|date of birth|birth ?date|geboren am|née? le|nacid[oa] el"
)
# Date field order, keyed by separator.
DATE_ORDER_BY_SEPARATOR = {"-": "Ymd", ".": "dmY", "/": "mdY"}

_STREET_NAME_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]++"
_PREFIXED_STREET_PATTERN = (
    rf"(?i:{'|'.join(_LEADING_STREET_TYPES)})(?: (?:{'|'.join(_STREET_PARTICLES)})){{0,2}}"
    rf"(?: {_STREET_NAME_PATTERN}){{1,3}}"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_CODE_PATTERN = r"\+(?:[0-9]{1,3}(?=[ .(-])|[17]|[0-9]{2})[ .-]?"
# Each entry is (kind, cues, pattern). A text must contain a cue substring to match, and group 1 is
# the span to replace. For matches with the same start, the longest wins, then the first listed.
_DIGITS = "0123456789"
_PATTERNS = [
    ("email", "@", r"(?<![\w.+-])[.+-]*+([\w.+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"),
    (
        "iban",
        _DIGITS,
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    (
        "card",
        _DIGITS,
        r"\b([2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
    ),
    ("national_id", "-", r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
    (
        "ipv4",
        _DIGITS,
        rf"\b(?<![0-9]\.)((?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})\b(?!\.[0-9])",
    ),
    ("ipv6", ":", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    (
        "phone",
        _DIGITS,
        rf"(?:{_COUNTRY_CODE_PATTERN}|(?<!\w))"
        r"((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    (
        "phone",
        "+",
        rf"(?<!\w){_COUNTRY_CODE_PATTERN}(\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}})\b(?![.-][0-9])",
    ),
    (
        "street",
        _DIGITS,
        rf"\b([0-9]{{1,5}}(?:(?: {_STREET_NAME_PATTERN}){{1,3}} (?:{'|'.join(_TRAILING_STREET_TYPES)})"
        rf"|,? {_PREFIXED_STREET_PATTERN}))\b",
    ),
    (
        "street",
        [word[1:] for word in _LEADING_STREET_TYPES],
        rf"\b({_PREFIXED_STREET_PATTERN},? [0-9]{{1,4}})\b",
    ),
    (
        "street",
        [suffix[1:] for suffix in STREET_SUFFIXES],
        rf"\b([A-ZÀ-Þ][a-zß-ÿ]+? ?(?i:{'|'.join(STREET_SUFFIXES)}) [0-9]{{1,4}})(?![0-9])",
    ),
    (
        "birth_date",
        _DIGITS,
        rf"(?i)\b(?:{_BIRTH_KEYWORD_PATTERN})(?: on| is|:)? "
        r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\2[0-9]{4})\b",
    ),
    (
        "secret",
        "I_",
        r"\b(?:A[KS]IA(?=[A-Z0-9]{16}\b)|gh[pousr]_|sk_live_)([A-Za-z0-9]{16,})",
    ),
    ("secret", "\"'", r"""["']([0-9a-fA-F]{32,}+)["']"""),
    (
        "secret",
        "=:",
        r"""(?i)(?:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
        r"""(?:=["']?| ?[=:] ?(?:["']|(?=[^\s"']{0,64}[0-9])))([^\s"',;]{6,})""",
    ),
]
_DETECTORS = [(kind, cues, re.compile(pattern)) for kind, cues, pattern in _PATTERNS]

_NAME_PATTERN = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
_NAME_WORD_RE = regex.compile(r"\b\p{Lu}[\p{L}\p{M}]++")
_PERSON_RE = regex.compile(
    rf"\b(?:(?:\L<short>\.? |\L<long> ){{1,3}}+|(?=(?i:\L<given>)[ -]\p{{Lu}}))"
    rf"({_NAME_PATTERN}(?:(?: \p{{Lu}}\.)? {_NAME_PATTERN}){{0,2}})",
    short=_SHORT_TITLES,
    long=_FULL_TITLES,
    given=_KNOWN_NAMES,
)
_NAME_CUES = _KNOWN_NAMES | {title.lower() for title in _SHORT_TITLES + _FULL_TITLES}
_HAN_NAME_RE = regex.compile(r"\p{Han}{1,3}(?=\L<titles>)", titles=_HAN_TITLES)
# Gendered suffixes of surnames, then of given names. They are excluded from the replaced span.
_GENDERED_ENDING_RE = re.compile(
    r"(?i)(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|ová|sk[ia]"
    r"|ette|elle|a|o|а|я|ий|ей|α|η)$"
)
_SEPARATOR_INSENSITIVE_KINDS = {"phone", "card", "iban", "national_id", "secret"}


class Entity(NamedTuple):
    """A character span to replace. Mentions of the same entity share a kind and value."""

    kind: str
    value: str
    start: int
    end: int


def find_entities(text: str) -> list[Entity]:
    """Return the non-overlapping entities in a text, ordered by position."""
    candidates = sorted(
        [*_find_pattern_matches(text), *_find_names(text)],
        key=lambda span: (span[1], -span[2]),
    )
    entities = []
    for kind, start, end in candidates:
        if not entities or start >= entities[-1].end:
            entities.append(
                Entity(kind, _canonicalize_mention(kind, text[start:end]), start, end)
            )
    return entities


def is_bare_stem(word: str) -> bool:
    """Check that a lowercase word is not a known given name or title and has no gendered suffix."""
    return word not in _NAME_CUES and not _GENDERED_ENDING_RE.search(word)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _canonicalize_mention(kind: str, mention: str) -> str:
    if kind == "birth_date":
        return _to_iso_date(mention)
    value = (
        "".join(filter(str.isalnum, mention))
        if kind in _SEPARATOR_INSENSITIVE_KINDS
        else mention
    )
    return value if kind == "secret" else value.lower()


def _to_iso_date(mention: str) -> str:
    """Return an ISO date, or an empty string if invalid. Swap day and month if month exceeds 12."""
    sep = next(filter(mention.__contains__, DATE_ORDER_BY_SEPARATOR))
    year, month, day = map(
        dict(zip(DATE_ORDER_BY_SEPARATOR[sep], map(int, mention.split(sep)))).get, "Ymd"
    )
    try:
        return (
            date(year, month, day) if month <= 12 else date(year, day, month)
        ).isoformat()
    except ValueError:
        return ""


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, cues, pattern in _DETECTORS:
        if any(map(text.__contains__, cues)):
            for match in pattern.finditer(text):
                if _is_plausible(kind, _canonicalize_mention(kind, match[1])):
                    yield kind, *match.span(1)


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_remainder(value) == 0
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ipv6":
        try:
            return not ipaddress.IPv6Address(value).is_reserved and any(
                map(str.isdigit, value)
            )
        except ValueError:
            return False
    return bool(value)


def _find_names(text: str) -> Iterator[tuple[str, int, int]]:
    if any(map(text.__contains__, _HAN_TITLES)):
        yield from (("surname", *match.span()) for match in _HAN_NAME_RE.finditer(text))
    if _NAME_CUES.isdisjoint(map(str.lower, _NAME_WORD_RE.findall(text))):
        return
    person_names = " ".join(_PERSON_RE.findall(text))
    name_parts = set(map(str.lower, _NAME_WORD_RE.findall(person_names)))
    for match in _NAME_WORD_RE.finditer(text):
        word = match[0].lower()
        if word in name_parts and word in _KNOWN_NAMES:
            yield "given_name", *match.span()
        elif word in name_parts and word not in _NAME_CUES:
            yield "surname", match.start(), match.start() + len(
                _GENDERED_ENDING_RE.sub("", match[0])
            )
