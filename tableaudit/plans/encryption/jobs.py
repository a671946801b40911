"""Named jobs for column-level encryption, decryption and key rotation. No passphrase or key is stored or logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.encryption import (
    decrypt_columns,
    encrypt_columns,
    decrypt_tokens_with_status,
    rotate_tokens,
)
from tableaudit.sources.stores import publish
from tableaudit.sources.tables import SUBMITTED_LINES, load_tables
from tableaudit.sources.workspace import new_scratch_path

# The sample store's passphrases are public and provide no security. Use your own for real data.
SAMPLE_PASSPHRASE = "fixture-passphrase"
SAMPLE_NEW_PASSPHRASE = "rotated-passphrase"


def encrypt_column(
    spark: SparkSession,
    data_dir: str,
    passphrase: str = SAMPLE_PASSPHRASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the submitted zone lists with each line replaced by an encrypted token.

    Return each token with its decrypted line. The result is read back from the output, so it matches the stored
    tokens even after a task retry, and no plaintext is stored or cached.
    """
    lines = load_tables(spark, data_dir)[SUBMITTED_LINES]
    encrypted_df = encrypt_columns(
        lines.withColumnRenamed("line", "token"), ["token"], passphrase
    )
    published_df = publish(
        encrypted_df, out_dir or new_scratch_path(spark, "encrypted-lines")
    )
    decrypted_df = decrypt_columns(
        published_df.withColumn("line", F.col("token")), ["line"], passphrase
    )
    return decrypted_df.select(
        "file_name", "line", "token", F.length("token").alias("token_length")
    )


def decrypt_column(
    spark: SparkSession, data_dir: str, passphrase: str = SAMPLE_PASSPHRASE
) -> DataFrame:
    """Decrypt each zone's contact address, flagging tokens that cannot be decrypted instead of failing."""
    decrypted_df = decrypt_tokens_with_status(
        load_tables(spark, data_dir).zones, "contact_token", passphrase, text="contact"
    )
    return decrypted_df.select("id", "contact", "status")


def rotate_passphrase(
    spark: SparkSession,
    data_dir: str,
    passphrase: str = SAMPLE_PASSPHRASE,
    new_passphrase: str = SAMPLE_NEW_PASSPHRASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a copy of the zones with contact tokens re-encrypted using ``new_passphrase``, and return the tokens.

    Tokens that cannot be decrypted are left unchanged, since they may use a third passphrase. The copy's
    ``status`` column indicates which tokens were rotated.
    """
    rotated_df = rotate_tokens(
        load_tables(spark, data_dir).zones, "contact_token", passphrase, new_passphrase
    )
    token = F.col("contact_token")
    published_df = publish(
        rotated_df, out_dir or new_scratch_path(spark, "rotated-zones")
    )
    return published_df.select(
        "id", "status", token.alias("new_token"), F.length(token).alias("token_length")
    )
