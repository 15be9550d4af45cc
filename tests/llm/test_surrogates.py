"""All names, addresses, numbers and credentials in this module are synthetic test data."""

from __future__ import annotations

import ipaddress
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    runs_python,
    text,
)
from tradehall.llm import queries, surrogates
from tradehall.llm.corpus import read_table
from tradehall.llm.entities import GIVEN_NAMES
from tradehall.llm.surrogates import replace_entities
from tradehall.sources.scratch import scratch_table

SAMPLES = {
    "email": (
        "Jo.Doe7@mail.example.org",
        r"[A-Z][aeiou]\.[A-Z][aeiou]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    "same email": ("JO.DOE7@MAIL.EXAMPLE.ORG", r"[A-Z.\d@]+\.ORG"),
    "cyrillic email": ("почта@пример.рф", r"[а-я]{5}@[а-я]{6}\.рф"),
    "phone": ("+1 (202) 555-0143", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "same phone": ("+1.202.555.0143", r"\+1\.\d{3}\.\d{3}\.\d{4}"),
    "card": ("4111111111111111", r"4\d{15}"),
    "same card": ("4111-1111-1111-1111", r"4\d{3}(-\d{4}){3}"),
    "ssn": ("000-12-3456", r"\d{3}-\d\d-\d{4}"),
    "ipv4": ("192.0.2.44", r"\d{3}\.\d\.\d\.\d\d"),
    "ipv6": ("2001:db8::8a2e:7334", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    "iban": ("DE00 1234 5678 9012 3456 78", r"DE\d\d( \d{4}){4} \d\d"),
    "token": ('token = "0123456789abcdef0123"', r'token = "\d{10}[a-f]{6}\d{4}"'),
    "access key": ("AKIA" + "MADEUP0123456789", r"AKIA[A-Z]{6}\d{10}"),
    "street": ("27b Old Mill Road", r"\d\d[a-z] [AEIOU][a-z]{2} [A-Z][a-z]{3} Road"),
    "woman": (
        "Anna Kowalska met Mrs. Kowalska, said Anna",
        r"(\w+) ([A-Z]\w{4}ska) met Mrs\. \2, said \1",
    ),
    "man": (
        "Dr. John McLane-Holt, or McLane-Holt",
        r"Dr\. \w+ ([A-Z][a-z][A-Z][a-z]{3}-[A-Z][a-z]{3}), or \1",
    ),
    "cyrillic": ("Ольга Петрова и Иван Петров", r"\w+ ([А-Я][а-я]{3})ова и \w+ \1ов"),
    "greek": ("Νίκος Παππάς", r"\w+ [Α-Ω][α-ωά]{4}ς"),
}
TEXTS_WITHOUT_PII = [
    "Build 1.2.3.4.5 of 2024-01-02 12:30:45 costs 1,000.50.",
    "Anna Anna Anna",
    "The End. New York, key: value",
    "3 Short Stories, and 12 miles down the Road",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    rows = [(n, f"<{original}>") for n, (original, _) in enumerate(SAMPLES.values())]
    result = collect_by_id(replace_entities(documents(spark, rows), "key"))
    return {name: result[n].text[1:-1] for n, name in enumerate(SAMPLES)}


@pytest.mark.parametrize("name", SAMPLES)
def test_surrogate_differs_but_preserves_script_and_format(replaced, name):
    original, pattern = SAMPLES[name]
    assert replaced[name] != original and re.fullmatch(pattern, replaced[name])


def test_format_variants_of_entity_map_to_same_surrogate(replaced):
    for kind in ("email", "phone", "card"):
        assert (
            len(
                {
                    re.sub(r"\W", "", replaced[name].lower())
                    for name in (kind, f"same {kind}")
                }
            )
            == 1
        )


def test_card_iban_and_ip_surrogates_are_valid(replaced):
    digits = [int(digit) for digit in reversed(replaced["card"])]
    assert (
        sum([*digits[::2], *(sum(divmod(2 * digit, 10)) for digit in digits[1::2])])
        % 10
        == 0
    )
    iban = replaced["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(replaced[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_given_names_preserve_gender_and_script(replaced):
    expected = {
        ("woman", 0): ("Latin", "female"),
        ("man", 1): ("Latin", "male"),
        ("greek", 0): ("Greek", "male"),
    }
    expected |= {
        ("cyrillic", 0): ("Cyrillic", "female"),
        ("cyrillic", 3): ("Cyrillic", "male"),
    }
    for (name, position), group in expected.items():
        assert replaced[name].split()[position] in set(GIVEN_NAMES[group]) - {
            SAMPLES[name][0].split()[position]
        }


def test_surrogates_stay_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    surnames = [
        consonant + vowel for consonant in "BCDFGHJKLMNPRS" for vowel in "aeiou"
    ]
    addresses = [f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(600)]
    rows = list(enumerate([*(f"Mr. {name}" for name in surnames), *addresses] * 2))
    result = collect_by_id(replace_entities(documents(spark, rows), "key"))
    new_texts = [result[n].text for n, _ in rows]
    assert (
        new_texts[: len(rows) // 2] == new_texts[len(rows) // 2 :]
        and len(set(new_texts)) == len(rows) // 2
    )
    assert set(new_texts).isdisjoint(original for _, original in rows)


def test_edge_case_rows_are_preserved_and_surrogates_depend_on_key(
    spark, replaced, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        surrogates,
        "scratch_table",
        lambda df: captured_dfs.append(df) or scratch_table(df),
    )
    email = SAMPLES["email"][0]
    long_text = text("long", 30_000)
    pii_rows = [
        (1, email),
        (1, email),
        (None, email),
        (2, f"{long_text} {email} 192.0.2.44"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, *enumerate(TEXTS_WITHOUT_PII, 10)]
    result_df = replace_entities(
        documents(spark, pii_rows + clean_rows, "n_entities", "doc", "names", "kind"),
        "other key",
    )
    assert result_df.columns[4:] == [
        "doc",
        "names",
        "kind",
        "n_entities",
        "entity_kinds",
    ]
    assert captured_dfs and not any(map(runs_python, [*captured_dfs, result_df]))

    rows = result_df.collect()
    assert Counter(row[:2] for row in rows if not row.n_entities) == Counter(
        row[:2] for row in clean_rows
    )
    [new_email] = {row.text for row in rows if row.entity_kinds == ["email"]}
    [long_row] = (row for row in rows if row.doc_id == 2)
    assert len(rows) == len(pii_rows + clean_rows) and new_email not in (
        email,
        replaced["email"],
    )
    assert long_row.text.startswith(
        f"{long_text} {new_email} "
    ) and long_row.entity_kinds == ["email", "ipv4"]


def test_empty_input_returns_no_rows(spark):
    assert replace_entities(documents(spark, []), "key").collect() == []


def test_pseudonymization_replaces_all_pii_and_preserves_other_text(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\+1 \(\d+\) [\d-]+|\d{16}|\b[0-9a-fA-F]{40}\b"
    )
    result = collect_by_id(queries.pseudonymized_documents(spark, sample))
    for doc in read_table(spark, sample).collect():
        pii_values = pii_pattern.findall(doc.text)
        assert not any(value in result[doc.doc_id].text for value in pii_values)
        assert result[doc.doc_id].n_entities == len(pii_values)
        assert pii_pattern.sub("", result[doc.doc_id].text) == pii_pattern.sub(
            "", doc.text
        )
