"""All addresses, numbers, dates, tokens and passphrases in this module are synthetic test data."""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tableaudit.llm.feistel import permute_symbols, symbol
from tableaudit.llm.jobs import pseudonymized_documents
from tableaudit.llm.pseudonyms import pseudonymize
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
    sql_rows,
)

PASSPHRASE = "made-up passphrase"
PII_VALUES = {
    "Jo.Doe+7@mail.example.org": "email",
    "josé@ćma.example": "email",
    "_jo_@example.org": "email",
    "jo.doe+7@MAIL.example.org": "email",
    "Иван@пример.рф": "email",
    f"{'jo.' * 40}x@example.org": "email",
    "0123456789abcdef" * 16: "secret",
    "7" * 10_000: "secret",
    "2001:db8::8a2e:370:7334": "ip_address",
    "fe80:0:0:0:202:B3FF:FE1E:8329": "ip_address",
    "0123456789abcdef0123456789abcdef01234567": "secret",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card_or_account",
    "4111-1111-1111-1111": "card_or_account",
    "4111111111111112": "card_or_account",
    "192.0.2.45": "ip_address",
    "123-45-6789": "social_security_number",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "29/02/2000": "date",
    "1900/01/01": "date",
    "2099-12-31T10:00": "date",
}
NON_PII_TEXTS = [
    "Version 3.14159265358979 costs 1,299.50 in 2019; see section 1.2.3.4.5 or write to @name.",
    "1900-02-29, 31.04.2020, 999.1.1.1, 000-12-3456, GB83WEST12345698765432, x4111111111111111, +1 2",
    "ISBN 9780306406157 came at 1567292400000; see 2019:12, 2001:db8:1, face::a::b and 12:30:45.",
]


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def reference_feistel(values, ranges, tweak):
    """Permute the values with a pure-Python reference implementation of the Feistel network."""

    def digest(*parts):
        return hashlib.sha256(",".join(map(str, parts)).encode()).hexdigest()

    values = list(values)
    for round_index in range(10):
        round_hash = digest(
            digest(PASSPHRASE),
            tweak,
            round_index,
            len(values),
            *values[1 - round_index % 2 :: 2],
        )
        for i in range(round_index % 2, len(values), 2):
            alphabet = ranges[i]
            values[i] = alphabet[
                (alphabet.index(values[i]) + int(digest(round_hash, i)[:15], 16))
                % len(alphabet)
            ]
    return values


@pytest.fixture(scope="module")
def originals(frame):
    return frame(
        "value string, text string", [(value, f"é ({value}).") for value in PII_VALUES]
    )


@pytest.fixture(scope="module")
def replaced(spark, originals):
    return spark.createDataFrame(pseudonymize(originals, PASSPHRASE).toArrow())


@pytest.fixture(scope="module")
def pseudonyms(replaced):
    return {
        value: text[3:-2]
        for value, text in collect_by_key(replaced, "value", "text").items()
    }


def test_replaces_each_value_preserving_pii_kind_and_format(replaced, pseudonyms):
    assert collect_by_key(replaced, "value", "pii_kinds") == {
        value: [kind] for value, kind in PII_VALUES.items()
    }
    assert [
        value
        for value, pseudonym in pseudonyms.items()
        if pseudonym == value or shape(pseudonym) != shape(value)
    ] == []


def test_pseudonyms_pass_same_validation_as_originals(pseudonyms):
    assert (
        luhn_checksum(pseudonyms["4111111111111111"]),
        luhn_checksum(pseudonyms["4111111111111112"]),
    ) == (0, 1)
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert IPv4Address(pseudonyms["192.0.2.45"])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")
    assert datetime.strptime(pseudonyms["29/02/2000"], "%d/%m/%Y")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert pseudonyms["+1 (202) 555-0143"] == "+1 ({}) {}-{}".format(
        *pseudonyms["202-555-0143"].split("-")
    )
    assert (
        pseudonyms["Jo.Doe+7@mail.example.org"].lower()
        == pseudonyms["jo.doe+7@MAIL.example.org"].lower()
    )
    day = datetime.fromisoformat(pseudonyms["2000-02-29"])
    assert (pseudonyms["29.02.2000"], pseudonyms["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_inverse_restores_originals_only_with_same_passphrase(originals, replaced):
    restored_df = pseudonymize(replaced, PASSPHRASE, inverse=True)
    assert collect_row_multiset(restored_df, "value", "text") == collect_row_multiset(
        originals
    )
    assert not collect_row_multiset(
        pseudonymize(replaced, "another", inverse=True), "value", "text"
    ) & collect_row_multiset(originals)


def test_pseudonyms_match_reference_feistel_network(frame):
    def pseudonymize_date(day):
        digits = divmod((day - date(1900, 1, 1)).days, 4297)
        while True:
            digits = reference_feistel(digits, [range(17), range(4297)], "date")
            if (
                (
                    candidate := date(1900, 1, 1)
                    + timedelta(digits[0] * 4297 + digits[1])
                ).day
                <= 12
            ) == (day.day <= 12):
                return candidate

    def pseudonymize_secret(text):
        ranges = [
            b"0123456789" if character.isdigit() else b"abcdef" for character in text
        ]
        return bytes(reference_feistel(text.encode(), ranges, "secret")).decode()

    def format_line(day, secret, octets):
        return f"On {day:%d.%m.%Y}, {secret} came from {'.'.join(map(str, octets))}."

    expected = {}
    octet_ranges = [range(100, 256), range(10), range(10), range(10, 100)]
    for n in range(10, 100):
        day, secret, octets = (
            date(1900, 1, 1) + timedelta(n * 733),
            hashlib.md5(b"%d" % n).hexdigest(),
            (192, 0, 2, n),
        )
        replacements = (
            pseudonymize_date(day),
            pseudonymize_secret(secret),
            reference_feistel(octets, octet_ranges, "ip_address"),
        )
        expected[format_line(day, secret, octets)] = format_line(*replacements)
    result = pseudonymize(
        frame("original string, text string", [(text, text) for text in expected]),
        PASSPHRASE,
    )
    assert collect_by_key(result, "original", "text") == expected


def test_slash_separated_dates_are_permuted_within_each_date_format(frame):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]
    dates_per_format = [
        {day.strftime(date_format) for day in days}
        for date_format in ("%d/%m/%Y", "%m/%d/%Y")
    ]
    dates_df = frame(
        "value string, text string",
        [(value, value) for value in set.union(*dates_per_format)],
    )
    replacements = collect_by_key(pseudonymize(dates_df, PASSPHRASE), "value", "text")
    assert [
        {replacements[value] for value in valid_dates}
        for valid_dates in dates_per_format
    ] == dates_per_format


def test_key_is_not_exposed_in_query_plans(originals, capsys):
    pseudonymize(originals, PASSPHRASE).explain("extended")
    assert (
        hashlib.sha256(PASSPHRASE.encode()).hexdigest() not in capsys.readouterr().out
    )


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    id_col = F.col("id")
    symbols = [
        symbol(id_col % 7 + 3, 3, 9),
        symbol(F.floor(id_col / 7) % 10, 0, 9),
        symbol(F.floor(id_col / 70), 0, 12),
    ]
    domain_df = spark.range(910).select(F.array(*symbols).alias("symbols"))
    rows = domain_df.select(
        "symbols.value", permute_symbols(F.col("symbols"), F.lit("key"), F.lit("tweak"))
    ).collect()
    assert sorted(original for original, _ in rows) == sorted(
        permuted for _, permuted in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 8


def test_handles_edge_case_rows(documents, pseudonyms):
    long_text = f"{make_random_text(0, 100_000)} {'7' * 100_000}x {'a.' * 100_000}@ {'1 ' * 50_000}"
    rows = [
        (1, None),
        (2, ""),
        *enumerate(NON_PII_TEXTS, 3),
        (5, f"{long_text}192.0.2.45"),
    ]
    rows += [(None, "192.0.2.45 192.0.2.45")] * 2
    result = pseudonymize(
        with_conflicting_columns(documents(rows), "key", "pseudonymized", "pii_kinds"),
        PASSPHRASE,
    )
    assert [
        (row.text, len(row.pii_kinds), row.pseudonymized) for row in result.collect()
    ] == [
        (
            text and text.replace("192.0.2.45", pseudonyms["192.0.2.45"]),
            (text or "").count("192."),
            "pseudonymized",
        )
        for _, text in rows
    ]
    assert pseudonymize(documents([]), PASSPHRASE).isEmpty()


def test_job_replaces_only_pii_without_python_udfs_or_shuffle(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|(?i:[0-9a-f]{40})"
    )
    result = pseudonymized_documents(spark, sample_dir)
    pseudonymized_texts = collect_by_key(result, "doc_id", "text")
    for doc_id, text, *_ in sql_rows(sample_dir, "FROM documents"):
        assert not any(
            value in pseudonymized_texts[doc_id] for value in pii_pattern.findall(text)
        )
        assert pii_pattern.split(pseudonymized_texts[doc_id]) == pii_pattern.split(text)
    assert not re.search("Python|Exchange", get_physical_plan(result))
