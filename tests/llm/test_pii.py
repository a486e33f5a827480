"""Test that PII surrogates preserve type, format, gender and script, and map one-to-one."""

import re
import time
from datetime import date, datetime, timedelta
from itertools import product

import pytest
import regex

from gaugeworks.llm.entities import GIVEN_NAMES, find_entities
from gaugeworks.llm.pii import pseudonymize_pii
from gaugeworks.llm.surrogates import draw_surrogate, match_mention_format
from gaugeworks.operators import joins
from tests.llm.corpus import (
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)

# The key and all names, numbers and credentials in this file are synthetic test data.
KEY = b"test key"
MENTIONS = [
    ("email", "", "Jo.43@mail3.example.com", "."),
    ("phone", "+1 ", "(584) 555-0153", "%%%"),
    ("phone", "+49 ", "30 5550 1234", ""),
    ("card", "", "4111 1111 1111 1111", ""),
    ("national_id", "", "219-09-9999", ""),
    ("iban", "", "DE89 3704 0044 0532 0130 00", ""),
    ("ipv4", "", "198.51.100.7", "."),
    ("ipv6", "", "2001:db8::8a2e:370:7334", ""),
    ("secret", "AKIA", "EXAMPLE0EXAMPLE0", ""),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef01234567", '"'),
    ("secret", '"', "0123456789ABCDEF0123456789ABCDEF", '"'),
    ("secret", "password=", "hunter2hunter2", ""),
]


def rewrite_pii_texts(spark, texts):
    result_df = pseudonymize_pii(table(spark, list(enumerate(texts))), KEY)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("kind, before, mention, after", MENTIONS)
def test_surrogate_preserves_entity_type_and_format(kind, before, mention, after):
    text = f"so {before}{mention}{after} on"
    (entity,) = find_entities(text)
    assert (entity.kind, text[entity.start : entity.end]) == (kind, mention)
    raw_surrogate = draw_surrogate(KEY, kind, entity.value)
    assert (
        entity.value
        != raw_surrogate
        != draw_surrogate(b"other key", kind, entity.value)
    )
    surrogate = match_mention_format(mention, kind, raw_surrogate)
    assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", mention)
    assert find_entities(text.replace(mention, surrogate)) == [
        entity._replace(value=raw_surrogate)
    ]
    assert (
        match_mention_format(mention, kind, draw_surrogate(KEY, kind, entity.value, 9))
        != surrogate
    )


@pytest.mark.parametrize(
    "mention, shape",
    [
        ("221 Old Mill Road", r"[1-9]\d\d [A-Z]\w\w [A-Z]\w{3} Road"),
        ("12, rue de la Forêt", r"[1-9]\d, rue de la [A-Z]\w{4}"),
        ("Calle Mayor 5", r"Calle [A-Z]\w{4} [1-9]"),
        ("Mühlenstraße 17", r"[A-Z]\w{5}straße [1-9]\d"),
        ("Berliner Allee 3", r"[A-Z]\w{7} Allee [1-9]"),
    ],
)
def test_address_surrogate_preserves_street_type_and_format(mention, shape):
    (entity,) = find_entities(f"at {mention}.")
    raw_surrogate = draw_surrogate(KEY, "street", entity.value)
    surrogate = match_mention_format(mention, "street", raw_surrogate)
    assert re.fullmatch(shape, surrogate) and surrogate != mention
    assert find_entities(f"at {surrogate}.") == [entity._replace(value=raw_surrogate)]


def test_birth_dates_are_permuted_within_year(spark):
    dates = [date(1988, 1, 1) + timedelta(offset) for offset in range(366)]
    formats = ["born on %Y-%m-%d", "geboren am %d.%m.%Y", "DOB: %m/%d/%Y"]
    texts = rewrite_pii_texts(
        spark, ["; ".join(f"{day:{fmt}}" for day in dates) for fmt in formats]
    )
    iso_dates, german_dates, us_dates = (
        [datetime.strptime(mention, fmt).date() for mention in text.split("; ")]
        for text, fmt in zip(texts, formats)
    )
    assert iso_dates == german_dates == us_dates and sorted(iso_dates) == dates
    assert all(old != new for old, new in zip(dates, iso_dates))


def test_unknown_given_names_preserve_gender_suffix(spark):
    (text,) = rewrite_pii_texts(
        spark, ["Sra. Roberta Quill, Sr. Roberto Quill, Mme Colette Quill"]
    )
    stem, _ = re.fullmatch(
        r"Sra\. (\w+)a (\w+), Sr\. \1o \2, Mme \w{3}ette \2", text
    ).groups()
    assert stem != "Robert" and "Colette" not in text and "Quill" not in text


@pytest.mark.parametrize(
    "text",
    [
        make_clean_text(1),
        "Version 1.2.3.4.5 of 2025-06-01 12:30:45 costs 1,234,567.89 in std::vec, a::b",
        "Order 4111111111111112 at 999.1.1.1 holds the secret: nothing. Maria sings.",
        "Licensed under the Apache License, Version 2.0.",
        "In 12 days the Street was born 2025-02-30, and 3 of us rue the day.",
    ],
)
def test_ordinary_text_has_no_entities(text):
    assert find_entities(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "a.",
        "a@",
        "1 ",
        "A",
        "Dr. ",
        "Anna ",
        "token=",
        ":",
        '"a',
        "1 Rue ",
        "Agasse",
    ],
)
def test_detection_takes_linear_time(unit):
    start_time = time.process_time()
    find_entities(unit * (100_000 // len(unit)) + " 1 @ : +")
    assert time.process_time() - start_time < 2


def test_names_preserve_gender_script_case_and_coreference(spark):
    english, repeat_mention, russian, chinese = rewrite_pii_texts(
        spark,
        [
            "Mary Miller met Mr. John Miller. Later MILLER and Mary left.",
            "Dr. Miller",
            "Анна Петрова и Иван Петров",
            "，王先生",
        ],
    )
    pattern = r"(\w+) ([A-Z][a-z]+) met Mr\. (\w+) \2\. Later (\w+) and \1 left\."
    female_name, surname, male_name, upper_surname = re.fullmatch(
        pattern, english
    ).groups()
    assert (
        female_name != "Mary" and female_name.lower() in GIVEN_NAMES["latin", "female"]
    )
    assert male_name != "John" and male_name.lower() in GIVEN_NAMES["latin", "male"]
    assert (
        surname != "Miller"
        and upper_surname == surname.upper()
        and repeat_mention == f"Dr. {surname}"
    )
    female_name, stem = regex.fullmatch(
        r"(\w+) (\p{Cyrillic}+)ова и \w+ \2ов", russian
    ).groups()
    assert stem != "Петр" and female_name.lower() in GIVEN_NAMES["cyrillic", "female"]
    assert regex.fullmatch(r"，(?!王)\p{Han}先生", chinese)


@pytest.mark.parametrize("broadcast_limit", [2**20, -1])
def test_resolves_surrogate_collisions_across_documents(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 5)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    assert len({draw_surrogate(KEY, "ipv4", address) for address in addresses}) < len(
        addresses
    )
    *surrogates, combined_text = rewrite_pii_texts(
        spark, [*addresses, " ".join(addresses)]
    )
    assert surrogates == combined_text.split()
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )


def test_names_with_and_without_suffix_stay_distinct(spark):
    stems = list(map("".join, product("бвгдзклмнпрст", "уы", "бвгдзклмнпрст")))
    names = [stem + suffix for stem in stems for suffix in ("ов", "ин")]
    names += [stem + "у" + last_char for stem in stems for last_char in "бгдзклмпрст"]
    names += map(
        "".join, product("bcdfghklmnprst", "y", "bcdfghklmnprst", "bcdfghklmnprst")
    )
    names += [name for name in GIVEN_NAMES["latin", "female"] if len(name) == 4]
    (text,) = rewrite_pii_texts(
        spark, [", ".join(f"Dr. {name.title()}" for name in names)]
    )
    assert len(set(text.split(", "))) == len(names)


def test_phone_number_formats_share_a_surrogate(spark):
    international, national = rewrite_pii_texts(
        spark, ["+1 (584) 555-0153", "584.555.0153"]
    )
    assert (
        re.sub(r"\D", "", international)
        == "1" + re.sub(r"\D", "", national)
        != "15845550153"
    )


def test_recomputes_length_only_for_modified_text(spark):
    rows = [(1, "clean", None), (2, "Elizabeth Li", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    clean_row, modified_row = (
        pseudonymize_pii(docs, KEY, length="n_chars").sort("doc_id").collect()
    )
    assert clean_row == rows[0] and modified_row.n_chars == len(modified_row.text)


def test_clean_rows_are_unchanged_and_spans_locate_surrogates(spark):
    docs = table(
        spark, [*make_edge_case_rows(), (50, "Ask Elizabeth Li at 10.0.0.1 now")]
    )
    result_df = pseudonymize_pii(docs, KEY, spans="name")
    assert result_df.columns == docs.columns
    rows = result_df.collect()
    clean_df = result_df.filter("doc_id IS DISTINCT FROM 50").drop("name")
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        table(spark, make_edge_case_rows()).drop("name")
    )
    (modified_row,) = [row for row in rows if row.name]
    surrogates = [
        modified_row.text[span.start : span.end] for span in modified_row.name
    ]
    assert modified_row.text == "Ask {} {} at {} now".format(*surrogates)
    assert pseudonymize_pii(table(spark, []), KEY).collect() == []
