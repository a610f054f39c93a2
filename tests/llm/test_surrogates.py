"""Test PII pseudonymisation. All names, numbers, addresses and credentials are synthetic."""

import ipaddress
import re
from unicodedata import category, name

import pytest

from shopstream.llm import entities, surrogates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    numbered,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

# Each case is a (preceding text, PII mention) pair.
PII_CASES = {
    "email": ("write to ", "Jo.Doe+x7@mail.example.com"),
    "accented_email": ("(", "éreque.34@mail7.example.org"),
    "phone": ("call ", "+1 (017) 555-7713"),
    "long_phone": ("tel ", "+49 30 5550 1234"),
    "ipv4": ("from ", "203.0.113.77"),
    "ipv6": ("from ", "2001:db8::8a2e:370"),
    "card": ("card ", "4111 1111 1111 1111"),
    "bare_card": ("card ", "9807915762804490"),
    "iban": ("pay ", "DE89 3704 0044 0532 0130 00"),
    "national_id": ("id ", "078-05-1120"),
    "access_key": ("use ", "AKIA" + "EXAMPLE7" * 2),
    "secret": ('token = "', "04dbebab91ab85687d33eeaaf9ac699e"),
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Licensed under the Apache License, Version 2.0. See 1.2.3.4.5, 999.1.1.1 and 12:30:45.",
    "On 2024-03-09 we sold 1,250,000 units @ 3 each. The key: understanding. New York wins.",
    "x" * 200_000 + "@" + "y." * 50_000,
]


def run_pii_replacement(spark, texts, key="test key"):
    result_df = surrogates.replace_personal_data(numbered(spark, texts), key)
    return [text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")]


def layout(text):
    return [(category(c), name(c).split()[0]) if c.isalnum() else c for c in text]


def test_preserves_pii_formats_and_leaves_pii_free_texts_unchanged(spark):
    texts = [f"{prefix}{mention}, ok." for prefix, mention in PII_CASES.values()]
    actual = run_pii_replacement(spark, texts + PII_FREE_TEXTS)
    replacements = {}
    assert actual[len(texts) :] == PII_FREE_TEXTS
    for (pii_type, (prefix, mention)), text in zip(PII_CASES.items(), actual):
        replacements[pii_type] = text.removeprefix(prefix).removesuffix(", ok.")
        assert replacements[pii_type] != mention and layout(
            replacements[pii_type]
        ) == layout(mention), pii_type

    assert replacements["email"].endswith(".com") and replacements[
        "access_key"
    ].startswith("AKIA")
    assert re.fullmatch("[0-9a-f]+", replacements["secret"])
    assert [
        ipaddress.ip_address(replacements[pii_type]).version
        for pii_type in ("ipv4", "ipv6")
    ] == [4, 6]
    digits = [int(digit) for digit in reversed(replacements["card"].replace(" ", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = replacements["iban"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Keller met Mr. Brandt and Keller left",
        "Ольга Петрова",
        "Νίκος Παππάς",
    ]
    english, russian, greek, titled_name = map(
        str.split, run_pii_replacement(spark, [*texts, "Frau Dr. Keller"])
    )
    name_groups = [("latin", "female"), ("cyrillic", "female"), ("greek", "male")]
    for (given_name, surname), text, name_group in zip(
        (english[:2], russian, greek), texts, name_groups
    ):
        old_given_name, old_surname = text.split()[:2]
        assert (
            given_name != old_given_name
            and given_name in entities.GIVEN_NAMES[name_group].split()
        )
        assert surname != old_surname and layout(surname) == layout(old_surname)
    assert english[2:4] == ["met", "Mr."] and english[4] != "Brandt"
    assert english[1] == english[6] == titled_name[2] and titled_name[:2] == [
        "Frau",
        "Dr.",
    ]
    assert russian[1].endswith("ова")


def test_surrogates_are_deterministic_per_normalized_entity_and_key(spark, harsh):
    texts = ["A.B@example.com +1 (212) 555-0100", "a.b@EXAMPLE.com +1-212-555-0100"]
    first, second = actual = run_pii_replacement(spark, texts)
    assert re.sub(r"[ ()-]", "", first.lower()) == re.sub(r"[ ()-]", "", second.lower())
    assert run_pii_replacement(harsh, texts[::-1]) == actual[::-1]
    assert set(run_pii_replacement(spark, texts, "another key")).isdisjoint(actual)


def test_surrogates_do_not_collide_when_value_space_is_exhausted(spark):
    originals = [f"{a}@{b}.de" for a in "0123456789" for b in "aeiou"][:30]
    originals += [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    actual = run_pii_replacement(spark, [" ".join(originals), *originals[:3] * 50])
    replacements = actual[0].split()
    assert len(set(replacements)) == len(originals) and set(replacements).isdisjoint(
        originals
    )
    assert actual[1:] == replacements[:3] * 50


def test_handles_nulls_and_duplicate_ids_without_python_udfs(spark):
    rows = [(doc_id, "a@example.com") for doc_id in (None, 1, 1)] + [
        (1, "none"),
        (2, None),
    ]
    docs_df = add_extra_columns(
        make_dataframe(spark, "doc_id BIGINT, text STRING", rows),
        "n_entities",
        "key",
        "names",
    )
    result_df = surrogates.replace_personal_data(docs_df, "test key")
    assert collect_sorted_tuples(result_df, "doc_id", "n_entities") == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
    ]
    assert_extra_columns_preserved(result_df, "key", "names")
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert run_pii_replacement(spark, []) == []
