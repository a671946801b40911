"""Tests for column encryption. All passphrases, addresses and corrupted tokens are synthetic test data."""

import base64
import hashlib
import shutil
import subprocess

import pytest

from tableaudit import load_tables
from tableaudit.operators.encryption import decrypt_columns, encrypt_columns
from tableaudit.plans.encryption.jobs import (
    decrypt_column,
    encrypt_column,
    rotate_passphrase,
)
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
    sql_rows,
)
from tests.support.stores import write_store

PASSPHRASE = "fixture-passphrase"
IV = bytes(range(16))
# Test vectors: each plaintext maps to its token, generated with OpenSSL using PASSPHRASE and IV.
KNOWN_TOKENS = {
    "sample": "AAECAwQFBgcICQoLDA0OD2PS/+eIe9DIVZtcla8nBec=",
    "": "AAECAwQFBgcICQoLDA0OD5lFfYkZPTqCdl64s/Du92E=",
    "0123456789abcdef": "AAECAwQFBgcICQoLDA0OD0zWJGDWr1LqXfC0xg4hbLiCk7m4hm9F5zYgsQRdr1V8",
    "zon\u00e9": "AAECAwQFBgcICQoLDA0OD4fSbxg8qzrEZbMnSwYpZKU=",
}
SAMPLE = KNOWN_TOKENS["sample"]

needs_openssl = pytest.mark.skipif(
    not shutil.which("openssl"), reason="OpenSSL is not installed"
)


def flip_byte(token, index):
    """Flip a byte's high bit. In CBC, flipping an IV bit flips the same bit in the first plaintext block."""
    raw = bytearray(base64.b64decode(token))
    raw[index] ^= 0x80
    return base64.b64encode(raw).decode()


INVALID_TOKENS = {
    "empty": "",
    "blank": " \n",
    "only an IV": base64.b64encode(IV).decode(),
    "part of a block": KNOWN_TOKENS["0123456789abcdef"][:-4],
    "no base64 padding": SAMPLE.rstrip("="),
    "too much base64 padding": SAMPLE + "====",
    "foreign characters": SAMPLE[:8] + "!!!!" + SAMPLE[8:],
    "URL-safe alphabet": SAMPLE.replace("/", "_").replace("+", "-"),
    "wrong block padding": flip_byte(SAMPLE, 10),
    "not UTF-8": flip_byte(SAMPLE, 0),
}


def openssl_decrypt(token, passphrase):
    """Decrypt a token with OpenSSL and return the plaintext, or None on failure."""
    key = hashlib.md5(passphrase.encode()).hexdigest()
    try:
        raw = base64.b64decode("".join(token.split()), validate=True)
        command = [
            "openssl",
            "enc",
            "-d",
            "-aes-128-cbc",
            "-K",
            key,
            "-iv",
            raw[:16].hex(),
        ]
        return subprocess.run(
            command, input=raw[16:], capture_output=True, check=True
        ).stdout.decode()
    except (ValueError, subprocess.CalledProcessError):
        return None


def test_encrypt_with_fixed_iv_matches_test_vectors(frame):
    df = frame(
        "text string, token string", [(text, text) for text in (*KNOWN_TOKENS, None)]
    )
    assert collect_by_key(
        encrypt_columns(df, ["token"], PASSPHRASE, IV), "text", "token"
    ) == {**KNOWN_TOKENS, None: None}


def test_physical_plan_does_not_leak_passphrase_or_key(spark, sample_dir):
    plan = get_physical_plan(
        decrypt_columns(
            load_tables(spark, sample_dir).zones, ["contact_token"], PASSPHRASE
        )
    ).lower()
    assert (
        PASSPHRASE not in plan
        and hashlib.md5(PASSPHRASE.encode()).hexdigest() not in plan
    )


def test_decrypt_flags_invalid_tokens_and_ignores_whitespace(spark, tmp_path):
    tokens = [
        f" {SAMPLE[:9]}\r\n\t{SAMPLE[9:]}\n",
        KNOWN_TOKENS[""],
        None,
        *INVALID_TOKENS.values(),
    ]
    store = write_store(
        tmp_path,
        zones=[dict(id=id_, contact_token=token) for id_, token in enumerate(tokens)],
    )
    expected = [
        ("sample", "OK"),
        ("", "OK"),
        (None, "ABSENT"),
        *[(None, "UNREADABLE")] * len(INVALID_TOKENS),
    ]
    assert collect_by_key(
        decrypt_column(spark, store), "id", "contact", "status"
    ) == dict(enumerate(expected))


@needs_openssl
def test_decrypt_matches_openssl_on_sample_data(spark, sample_dir):
    tokens = sql_rows(sample_dir, "SELECT id, contact_token FROM zones")
    expected = {
        id_: None if token is None else openssl_decrypt(token, PASSPHRASE)
        for id_, token in tokens
    }
    assert (
        collect_by_key(decrypt_column(spark, sample_dir), "id", "contact") == expected
    )


def test_encrypt_generates_unique_tokens_and_does_not_store_plaintext(
    spark, data_dir, tmp_path
):
    result = encrypt_column(spark, data_dir, out_dir=str(tmp_path))
    rows = result.collect()
    assert collect_row_multiset(result, "file_name", "line") == collect_row_multiset(
        load_tables(spark, data_dir)["hopper_lines"]
    )
    assert len({row.token for row in rows}) == len(rows)
    for row in rows:
        assert (
            len(base64.b64decode(row.token, validate=True))
            == 32 + len(row.line.encode()) // 16 * 16
        )
        assert row.token_length == len(row.token)

    stored_df = spark.read.parquet(get_latest_path(spark, str(tmp_path)))
    assert collect_row_multiset(stored_df) == collect_row_multiset(
        result, "file_name", "token"
    )


@needs_openssl
def test_rotation_reencrypts_valid_tokens_and_leaves_others_unchanged(spark, tmp_path):
    tokens = [*KNOWN_TOKENS.values(), None, *INVALID_TOKENS.values()]
    zones = [
        dict(id=id_, name=f"z{id_}.test.", contact_token=token)
        for id_, token in enumerate(tokens)
    ]
    result = rotate_passphrase(
        spark,
        write_store(tmp_path / "in", zones=zones),
        PASSPHRASE,
        "new",
        f"{tmp_path}/out",
    )
    rows = result.orderBy("id").collect()

    rotated_rows = rows[: len(KNOWN_TOKENS)]
    unchanged_rows = rows[len(KNOWN_TOKENS) :]
    assert [
        (row.status, openssl_decrypt(row.new_token, "new")) for row in rotated_rows
    ] == [("ROTATED", text) for text in KNOWN_TOKENS]
    assert [(row.status, row.new_token) for row in unchanged_rows] == [
        ("ABSENT", None),
        *(("KEPT", token) for token in INVALID_TOKENS.values()),
    ]
    stored_df = spark.read.parquet(get_latest_path(spark, f"{tmp_path}/out"))
    assert stored_df.columns == ["id", "name", "parent_id", "contact_token", "status"]
    assert collect_by_key(stored_df, "id", "contact_token") == {
        row.id: row.new_token for row in rows
    }


def test_encrypt_reads_current_input_on_each_call_without_caching(spark, tmp_path):
    tokens = set()
    for lines in (["a", "b"], ["a", "b"], ["c", "d", "e"]):
        store = write_store(
            tmp_path, hopper_lines=[dict(file_name="list", line=line) for line in lines]
        )
        rows = encrypt_column(spark, store).collect()
        assert sorted(row.line for row in rows) == lines
        tokens |= {row.token for row in rows}
    assert len(tokens) == 7
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
