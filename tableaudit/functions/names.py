"""Parse, normalize and validate domain names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most 254 characters in total. Each label has 1 to 63 characters and is followed by a dot.
NAME_PATTERN = r"\A(?!.{255})(?:[a-z0-9_-]{1,63}+\.)++\z"


def first_field(line: Column | str) -> Column:
    """Return the text before the first tab, or the whole line if it has none."""
    return F.substring_index(line, "\t", 1)


def normalize_name(line: Column | str) -> Column:
    """Return the line's domain name in canonical form: trimmed, lowercased and with a trailing dot.

    Only A to Z are lowercased, because DNS compares all other characters exactly.
    """
    trimmed = F.btrim(first_field(line), F.lit(" \r"))
    fqdn = F.when(trimmed.endswith("."), trimmed).otherwise(
        F.concat(trimmed, F.lit("."))
    )
    # translate() is slow, so apply it only to the few names that need it.
    has_uppercase = F.rlike(line, F.lit("[A-Z]"))
    return F.when(
        has_uppercase, F.translate(fqdn, ascii_uppercase, ascii_lowercase)
    ).otherwise(fqdn)


def is_valid_name(name: Column) -> Column:
    """Check whether a normalized name is valid for the crawler to poll."""
    return name.rlike(NAME_PATTERN)
