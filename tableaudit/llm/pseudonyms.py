"""Replace PII in text with format-preserving pseudonyms.

Each validated value is permuted within its format using a secret key. Pseudonyms are deterministic across documents
and runs, and need no lookup table or shuffle: the job is a single projection of built-in expressions.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.columns import let
from tableaudit.llm.feistel import permute_symbols
from tableaudit.llm.pii_formats import PII_FORMATS, PiiFormat
from tableaudit.sources.frames import create_literal_df, get_unused_column_name

RESULT_SCHEMA = "struct<text: string, kinds: array<string>>"
# A match must not be part of a longer word or number, except that a time of day may follow a date.
VALUE_START = "(?<![0-9A-Za-z])"
VALUE_END = "(?:(?![0-9A-Za-z])|(?=T[0-9]{2}:))"


def pseudonymize(
    documents: DataFrame,
    passphrase: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in the ``text`` column of ``documents`` with pseudonyms, leaving everything else unchanged.

    Adds or overwrites ``pii_kinds``, which lists the type of each replaced value in order. Numbers and dates get the
    same pseudonym regardless of punctuation, and email addresses regardless of case. Values that fail validation, such
    as 30 February or an IBAN with wrong check digits, are left unchanged. A long number that fails the Luhn check may
    still be an account number or a mistyped card, so it is replaced with another that also fails, unless it looks like
    an ISBN or epoch milliseconds. If several ``formats`` match a value, the first in which it is valid is used.
    Set ``inverse`` to restore the original values.

    Null and empty texts pass through with empty ``pii_kinds``, and long texts are scanned in full. Only ``text`` is
    read, so duplicate rows get the same result. Empty input returns no rows. The key never appears in query plans or
    logs. Pseudonyms are reversible by design, so this is not anonymization.
    """
    if not passphrase:
        raise ValueError("the passphrase must not be empty")
    text = F.col("text")
    key_col = get_unused_column_name(documents, "key")
    result_col = get_unused_column_name(documents, "pseudonymized")
    key_df = create_literal_df(
        documents.sparkSession,
        [[hashlib.sha256(passphrase.encode()).hexdigest()]],
        "key string",
    )
    # Every format contains a digit or an at sign, and prefiltering on those is far cheaper than the full regex.
    rewritten = F.when(
        text.rlike("[0-9@]"),
        let(F.col(key_col), lambda key: _replace_pii(text, key, formats, inverse)),
    )
    result = F.coalesce(
        rewritten.cast(RESULT_SCHEMA), F.struct(text, F.array()).cast(RESULT_SCHEMA)
    )
    result_df = documents.withColumn(key_col, key_df.scalar()).withColumn(
        result_col, result
    )
    return result_df.withColumns(
        {"text": F.col(result_col)["text"], "pii_kinds": F.col(result_col)["kinds"]}
    ).drop(key_col, result_col)


def _replace_pii(
    text: Column, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    combined_pattern = (
        f"{VALUE_START}(?:{'|'.join(fmt.pattern for fmt in formats)}){VALUE_END}"
    )

    def apply_replacements(replacements: Column) -> Column:
        segments = F.zip_with(
            F.split(text, combined_pattern),
            replacements["text"],
            lambda prefix, replacement: F.concat_ws("", prefix, replacement),
        )
        return F.struct(
            F.array_join(segments, ""), F.array_compact(replacements["kind"])
        )

    matches = F.regexp_extract_all(text, F.lit(combined_pattern), 0)
    return let(
        F.transform(
            matches, lambda match: _build_replacement(match, key, formats, inverse)
        ),
        apply_replacements,
    )


def _build_replacement(
    match: Column, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's ``kind`` and replacement ``text``, or a null kind and the original text if no format is valid."""

    def try_parse(format_idx: int, fmt: PiiFormat) -> Column:
        def tag_with_format(symbols: Column) -> Column:
            fields = (
                F.lit(format_idx).alias("format"),
                F.lit(fmt.kind).alias("kind"),
                symbols.alias("symbols"),
            )
            return F.when(symbols.isNotNull(), F.struct(*fields))

        return F.when(
            match.rlike(f"^(?:{fmt.pattern})$"), let(fmt.read(match), tag_with_format)
        )

    def build_pseudonym(parsed: Column) -> Column:
        def evaluate_trait(values: Column) -> Column:
            return _dispatch_by_format(
                parsed["format"], formats, lambda fmt: fmt.trait and fmt.trait(values)
            )

        values = permute_symbols(
            parsed["symbols"], key, parsed["kind"], inverse, evaluate_trait
        )
        pseudonym = let(
            values,
            lambda permuted: _dispatch_by_format(
                parsed["format"], formats, lambda fmt: fmt.write(match, permuted)
            ),
        )
        return F.struct(
            parsed["kind"].alias("kind"), F.coalesce(pseudonym, match).alias("text")
        )

    return let(
        F.coalesce(
            *(try_parse(format_idx, fmt) for format_idx, fmt in enumerate(formats))
        ),
        build_pseudonym,
    )


def _dispatch_by_format(
    format_idx: Column,
    formats: Sequence[PiiFormat],
    build_expr: Callable[[PiiFormat], Column | None],
) -> Column:
    return F.coalesce(
        *(F.when(format_idx == i, build_expr(fmt)) for i, fmt in enumerate(formats))
    )
