"""The store's token format for encrypted text.

A token is padded base64 of a 16-byte IV followed by the AES-128-CBC ciphertext of PKCS#7-padded UTF-8
text. The key is the MD5 digest of a passphrase. The format is supported for compatibility with stored tokens.
Its key derivation is weak and the encryption is unauthenticated, so do not use it for new data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base64 length of an IV plus one ciphertext block.
MIN_TOKEN_LENGTH = 44
WHITESPACE_PATTERN = r"[ \t\r\n]"
BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def encrypt_text(text: Column, key: Column, iv: bytes | None = None) -> Column:
    """Encrypt ``text`` into a single-line token. Each row gets a fresh random IV unless ``iv`` is provided."""
    encrypted = F.aes_encrypt(text, key, F.lit("CBC"), F.lit("PKCS"), F.lit(iv or b""))
    return F.replace(F.base64(encrypted), F.lit("\r\n"))


def decrypt_text(token: Column, key: Column) -> Column:
    """Decrypt ``token``, returning null if it is malformed, has invalid padding or contains invalid UTF-8.

    The token format is validated first, because Spark's base64 decoder skips invalid characters and accepts
    missing padding, and its cipher decrypts an IV with no ciphertext to an empty string.
    """
    stripped = F.regexp_replace(token, WHITESPACE_PATTERN, "")
    length = F.octet_length(stripped)
    is_well_formed = (
        (length >= MIN_TOKEN_LENGTH)
        & (length % 4 == 0)
        & stripped.rlike(BASE64_PATTERN)
    )
    decrypted = F.try_aes_decrypt(
        F.unbase64(stripped), key, F.lit("CBC"), F.lit("PKCS")
    )
    return F.when(is_well_formed, F.try_validate_utf8(decrypted.cast("string")))
