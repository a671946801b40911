"""PII formats: how each type of PII is detected, validated, parsed into symbols and formatted back into text.

A pseudonym has the same length, separators and PII type as its original, and passes the same validation.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableaudit.llm.columns import let
from tableaudit.llm.feistel import symbol

Ranges = Sequence[tuple[int, int]]

DIGITS = [(ord("0"), ord("9"))]
HEX_DIGITS = [*DIGITS, (ord("A"), ord("F")), (ord("a"), ord("f"))]
# Digits and lowercase or caseless letter ranges: Latin, accented Latin, Greek, Cyrillic, Armenian, Hebrew and Arabic.
EMAIL_ALPHABETS = [
    (ord(low), ord(high)) for low, high in "09 az àö øþ αρ τω ая աֆ".split()
]
EMAIL_ALPHABETS += [(0x5D0, 0x5EA), (0x627, 0x63A), (0x641, 0x64A)]
# Character class body for digits and those scripts. Other scripts are excluded, as they may omit the space before
# an address.
EMAIL_LETTERS = r"0-9[\p{L}&&[\x{41}-\x{6FF}]]"
HEXTET = "[0-9A-Fa-f]{1,4}+"
# 13-digit numbers with these prefixes are ISBNs, or epoch milliseconds from 2001 to 2033.
NON_ACCOUNT_PREFIX = "(?:97[89]|1[0-9]{2})"
# Value ranges of one-, two- and three-digit octets.
OCTET_RANGES = [(0, 9), (10, 99), (100, 255)]
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Valid area, group and serial ranges for US Social Security numbers.
SSN_PART_RANGES = ([(1, 665), (667, 899)], [(1, 99)], [(1, 9999)])
# The years 1900 to 2099 have 17 * 4297 days, so their dates map one-to-one to two-digit mixed-radix numbers.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
YEAR = "(?:19|20)[0-9]{2}"


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a type of PII."""

    kind: str
    #: A Java regular expression without capturing groups.
    pattern: str
    #: Parses matched text into symbols; returns null if the text fails validation.
    read: Callable[[Column], Column]
    #: Builds the pseudonym from the matched text and its permuted symbol values.
    write: Callable[[Column, Column], Column]
    #: Optional predicate on symbol values that must give the same result for a pseudonym and its original.
    trait: Callable[[Column], Column] | None = None


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 remainder of an IBAN without spaces, which is 1 for a valid IBAN."""
    rotated = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _symbol_in_ranges(value: Column, ranges: Ranges) -> Column:
    """Convert ``value`` to a symbol of the range that contains it, or null if it is outside all ranges."""
    return F.coalesce(
        *(
            F.when(value.between(low, high), symbol(value, low, high))
            for low, high in ranges
        )
    )


def _text_to_symbols(text: Column, ranges: Ranges) -> Column:
    """Convert each character to a symbol. Those outside ``ranges`` get a single-value range, so they never change."""
    codes = F.transform(F.split(text, ""), F.ascii)
    return F.transform(
        codes,
        lambda code: F.coalesce(
            _symbol_in_ranges(code, ranges), symbol(code, code, code)
        ),
    )


def _codes_to_text(codes: Column) -> Column:
    return F.array_join(F.transform(codes, F.char), "")


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9A-Za-z]", "")


def _restore_separators(original: Column, stripped: Column) -> Column:
    """Insert the separators from ``original`` into ``stripped`` at their original positions."""
    separators = F.split(original, "[0-9A-Za-z]")
    return F.array_join(
        F.zip_with(
            separators,
            F.split(stripped, ""),
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _parse_card(text: Column) -> Column:
    return _text_to_symbols(F.regexp_replace(text, "[^0-9]|[0-9]$", ""), DIGITS)


def _format_card(text: Column, codes: Column) -> Column:
    """Format a card number with a check digit that preserves the Luhn remainder, and therefore whether it is valid."""
    payload = _codes_to_text(codes)
    check_digit = F.pmod(
        luhn_remainder(_strip_separators(text))
        - luhn_remainder(F.concat(payload, F.lit("0"))),
        F.lit(10),
    )
    return _restore_separators(text, F.concat(payload, check_digit.cast("string")))


def _parse_iban(text: Column) -> Column:
    return F.when(
        iban_remainder(_strip_separators(text)) == 1,
        _text_to_symbols(F.substr(_strip_separators(text), F.lit(5)), DIGITS),
    )


def _format_iban(text: Column, codes: Column) -> Column:
    country = F.left(text, F.lit(2))
    account = _codes_to_text(codes)
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return _restore_separators(
        text, F.format_string("%s%02d%s", country, check_digits, account)
    )


def _country_code(phone: Column) -> Column:
    """Extract the digits between a leading plus sign and the first separator, or just one digit if there is none."""
    return F.regexp_extract(phone, r"^\+([0-9]{1,3}(?![0-9])|[0-9])", 1)


def _parse_phone(text: Column) -> Column:
    return _text_to_symbols(
        F.substr(_strip_separators(text), F.length(_country_code(text)) + 1), DIGITS
    )


def _format_phone(text: Column, codes: Column) -> Column:
    return _restore_separators(
        text, F.concat(_country_code(text), _codes_to_text(codes))
    )


def _parse_ssn(text: Column) -> Column:
    parts = F.split(text, "-").cast("array<int>")
    return F.array(
        *(
            _symbol_in_ranges(parts[i], ranges)
            for i, ranges in enumerate(SSN_PART_RANGES)
        )
    )


def _split_email(text: Column) -> list[Column]:
    """Split an email address into leading punctuation, the part to pseudonymize, and the top-level domain."""
    return [
        F.regexp_extract(text, r"^([._%+-]*+)(.*)(\.[^.]*)$", group)
        for group in (1, 2, 3)
    ]


def _parse_email(text: Column) -> Column:
    codes = F.transform(
        F.split(_split_email(text)[1], ""),
        lambda char: F.ascii(_lower_if_reversible(char)),
    )
    return F.transform(
        codes,
        lambda code: F.coalesce(
            _symbol_in_ranges(code, EMAIL_ALPHABETS), symbol(code, code, code)
        ),
    )


def _format_email(text: Column, codes: Column) -> Column:
    """Format an email address with its original casing, so case variants get the same pseudonym apart from case."""

    def decode_with_case(original_char: Column, code: Column) -> Column:
        new_char = F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")
        return F.when(
            _lower_if_reversible(original_char) == original_char, new_char
        ).otherwise(F.upper(new_char))

    prefix, address, tld = _split_email(text)
    return F.concat(
        prefix,
        F.array_join(F.zip_with(F.split(address, ""), codes, decode_with_case), ""),
        tld,
    )


def _lower_if_reversible(char: Column) -> Column:
    """Lowercase a character only if uppercasing the result restores it."""
    return let(
        F.lower(char),
        lambda lowered: F.when(F.upper(lowered) == char, lowered).otherwise(char),
    )


def _parse_ipv6(text: Column) -> Column:
    """Parse an IPv6 address, skipping the first digit, which identifies its type. ``::`` marks omitted groups."""
    num_groups = F.regexp_count(text, F.lit(HEXTET))
    num_double_colons = F.regexp_count(text, F.lit("::"))
    is_valid = ((num_groups == 8) & (num_double_colons == 0)) | (
        (num_groups < 8) & (num_double_colons == 1)
    )
    return F.when(is_valid, _text_to_symbols(F.substr(text, F.lit(2)), HEX_DIGITS))


def date_format(layout: str) -> PiiFormat:
    """Build the format for dates from 1900 to 2099 in a ``layout`` of ``yyyy``, ``MM``, ``dd`` and separators.

    Ambiguous dates, whose day could be read as a month, map to ambiguous dates, and unambiguous dates to unambiguous
    ones. A slash-separated date and its pseudonym therefore parse with the same layout, which prevents collisions.
    """
    high_radix, low_radix = DAY_RADICES

    def offset_to_symbols(day_offset: Column) -> Column:
        high = symbol(F.floor(day_offset / low_radix), 0, high_radix - 1)
        low = symbol(day_offset % low_radix, 0, low_radix - 1)
        return F.when(day_offset.isNotNull(), F.array(high, low))

    def parse_date(text: Column) -> Column:
        fields = (
            F.substring(text, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return let(
            F.datediff(F.concat_ws("-", *fields).try_cast("date"), F.lit(FIRST_DAY)),
            offset_to_symbols,
        )

    def values_to_date(values: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY), values[0] * low_radix + values[1])

    def format_date(_: Column, values: Column) -> Column:
        new_date = values_to_date(values)
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$04d")
        )
        return F.format_string(
            template, F.year(new_date), F.month(new_date), F.day(new_date)
        )

    pattern = (
        re.escape(layout)
        .replace("yyyy", YEAR)
        .replace("MM", "[0-9]{2}")
        .replace("dd", "[0-9]{2}")
    )
    return PiiFormat(
        "date",
        pattern,
        parse_date,
        format_date,
        trait=lambda values: F.day(values_to_date(values)) <= 12,
    )


# Order matters: if several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        # Match an unbounded local part only at the start of a run of its characters, to avoid rescanning text.
        rf"(?:(?<![{EMAIL_LETTERS}._%+-])[{EMAIL_LETTERS}._%+-]++|[0-9A-Za-z][0-9A-Za-z._%+-]{{0,63}}+)"
        rf"@(?:[{EMAIL_LETTERS}-]++\.){{1,126}}[{EMAIL_LETTERS}&&[^0-9]]{{2,63}}",
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "secret",
        "[0-9A-Fa-f]{32,}+",
        lambda text: _text_to_symbols(text, HEX_DIGITS),
        lambda _, codes: _codes_to_text(codes),
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}(?!00|01|99)[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [0-9]{4}){1,6}(?: [0-9]{1,3})?)",
        _parse_iban,
        _format_iban,
    ),
    PiiFormat(
        "card_or_account",
        rf"(?<![0-9]\.)(?!{NON_ACCOUNT_PREFIX}[0-9]{{10}}(?![0-9]))[0-9]{{13,19}}"
        r"|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _parse_card,
        _format_card,
        trait=lambda codes: _codes_to_text(codes).rlike(
            f"^{NON_ACCOUNT_PREFIX}[0-9]{{9}}$"
        ),
    ),
    PiiFormat(
        "ip_address",
        rf"(?<![0-9]\.){OCTET}(?:\.{OCTET}){{3}}(?!\.[0-9])",
        lambda text: F.transform(
            F.split(text, r"\.").cast("array<int>"),
            lambda octet: _symbol_in_ranges(octet, OCTET_RANGES),
        ),
        lambda _, octets: F.array_join(octets.cast("array<string>"), "."),
    ),
    PiiFormat(
        "ip_address",
        f"(?<![0-9A-Fa-f]{{4}}:)[23Ff][0-9A-Fa-f]{{3}}(?:::?{HEXTET}){{1,7}}+(?![.:][0-9A-Fa-f])",
        _parse_ipv6,
        lambda text, codes: F.concat(F.left(text, F.lit(1)), _codes_to_text(codes)),
    ),
    PiiFormat(
        "social_security_number",
        "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        _parse_ssn,
        lambda _, parts: F.format_string(
            "%03d-%02d-%04d", parts[0], parts[1], parts[2]
        ),
    ),
    PiiFormat(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{8,15}|\+[0-9]{1,3}(?=(?:[ -]?[0-9]){7})(?:[ -][0-9]{1,8}+(?![./][0-9])){1,5}",
        _parse_phone,
        _format_phone,
    ),
    *map(
        date_format,
        ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"),
    ),
)
