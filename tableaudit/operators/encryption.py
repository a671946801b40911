"""Column-level encryption and decryption. See ``functions.cipher`` for the token format and its weaknesses."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.cipher import decrypt_text, encrypt_text
from tableaudit.sources.frames import create_literal_df


def derive_cipher_key(spark: SparkSession, passphrase: str) -> Column:
    """Derive the key from ``passphrase`` as a scalar subquery, since a literal would leak into plans and event logs."""
    digest = hashlib.md5(passphrase.encode()).digest()
    return create_literal_df(spark, [(digest,)], "cipher_key binary").scalar()


def encrypt_columns(
    df: DataFrame, columns: Iterable[str], passphrase: str, iv: bytes | None = None
) -> DataFrame:
    """Encrypt text columns into tokens. Pass ``iv`` only to reproduce known tokens: it reveals equal plaintexts."""
    key = derive_cipher_key(df.sparkSession, passphrase)
    return df.withColumns(
        {column: encrypt_text(F.col(column), key, iv) for column in columns}
    )


def decrypt_columns(
    df: DataFrame, columns: Iterable[str], passphrase: str
) -> DataFrame:
    """Replace token columns with their plaintext. Tokens that cannot be decrypted become null."""
    key = derive_cipher_key(df.sparkSession, passphrase)
    return df.withColumns(
        {column: decrypt_text(F.col(column), key) for column in columns}
    )


def decrypt_tokens_with_status(
    df: DataFrame, column: str, passphrase: str, text: str
) -> DataFrame:
    """Decrypt a token column into the column named by ``text`` and add a ``status``: OK, ABSENT or UNREADABLE."""
    decrypted_df = decrypt_columns(
        df.withColumn(text, F.col(column)), [text], passphrase
    )
    return decrypted_df.withColumn(
        "status", _token_status(column, text, readable="OK", unreadable="UNREADABLE")
    )


def rotate_tokens(
    df: DataFrame, column: str, old_passphrase: str, new_passphrase: str
) -> DataFrame:
    """Re-encrypt a token column and add a ``status``: ROTATED, ABSENT, or KEPT if the token cannot be decrypted.

    The plaintext exists only inside the task that processes the row.
    """
    decrypted_df = decrypt_columns(
        df.withColumn("_rotated", F.col(column)), ["_rotated"], old_passphrase
    )
    encrypted_df = encrypt_columns(decrypted_df, ["_rotated"], new_passphrase)
    status = _token_status(column, "_rotated", readable="ROTATED", unreadable="KEPT")
    return encrypted_df.withColumns(
        {column: F.coalesce("_rotated", column), "status": status}
    ).drop("_rotated")


def _token_status(
    token_col: str, result_col: str, readable: str, unreadable: str
) -> Column:
    return (
        F.when(F.col(token_col).isNull(), "ABSENT")
        .when(F.col(result_col).isNull(), unreadable)
        .otherwise(readable)
    )
