"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are packed as little-endian 32-bit integers, the format that training data loaders memory-map from disk.
"""

import json
import re
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableaudit.llm.columns import sanitize_utf8
from tableaudit.llm.words import iter_chunks

ID_BYTES = 4
# Maximum number of short words whose ids each worker caches. A full cache takes about 50 MB.
REMEMBERED_WORDS = 1_300_000
MAX_CACHED_WORD_BYTES = 40
# Bytes of text whose distinct words are looked up in one batch.
LOOKUP_BYTES = 8 * 2**20
LETTERS_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
LATIN_LETTERS = "".join(LETTERS_PATTERN.findall(bytes(range(256)).decode("latin-1")))
PUNCTUATION = ".,:;!?"
# Serialized config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class CachedWordEncoder:
    """Encodes texts word by word with an LRU cache. Check tokenizer compatibility with ``supports_word_encoding``.

    Tokenizers spend most of their time on normalization and pre-tokenization. These are precomputed once for each
    plain Latin letter, so words made of such letters go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
        }
        self.remembered = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._by_parts(words.dictionary.cast(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _by_parts(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode plain words as a lowercased stem plus trailing punctuation, so variants share one cache entry."""
        is_plain = pc.match_substring_regex(
            words, f"^{LETTERS_PATTERN.pattern}[{PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), words
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, LATIN_LETTERS), "")
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        # Arrow keeps freed memory for reuse, but splitting and cache lookups allocate different block sizes.
        pa.default_memory_pool().release_unused()
        ids = self._recalled(parts.dictionary).take(parts.indices)
        pa.default_memory_pool().release_unused()
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _recalled(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the ids of distinct words, moving them to the front of the cache and evicting LRU entries."""
        indices = pc.index_in(self.remembered["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = pa.array(
            map(self._worked_out, words.take(misses).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids = pa.concat_arrays(
            [self.remembered["ids"].filter(indices.is_valid()), new_ids]
        )
        entries = pa.record_batch(
            {"word": words, "ids": ids.take(np.append(hits, misses).argsort())}
        )
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        )
        # Update in two steps to avoid holding three copies of the cache at once.
        self.remembered = self.remembered.filter(indices.is_null())
        self.remembered = pa.concat_batches([cacheable, self.remembered])[
            :REMEMBERED_WORDS
        ]
        return entries["ids"]

    def _worked_out(self, word: str) -> bytes:
        if not LETTERS_PATTERN.fullmatch(word):
            return _encode_text(word, self.tokenizer)
        return _pack_ids(
            [token.id for token in self.model.tokenize(word.translate(self.spelling))]
        )


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    Each row has the ``doc_id``, the zero-based ``piece`` index, and the piece's ``start`` token offset, ``length`` and
    ``ids``. No other special token is added, but any that appear in the text are parsed as special tokens unless
    ``specials_as_text`` is set. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_encoder = supports_word_encoding(tokenizer)
    # Each worker deserializes a broadcast once, so a word cache stored in it is reused across tasks.
    state_bc = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    end_token = _pack_ids([end_id])
    piece_bytes = max_tokens * ID_BYTES

    def encode(texts: pa.Array) -> list[bytes]:
        worker_state = state_bc.value
        # This setting is lost when the tokenizer is serialized.
        worker_state["tokenizer"].encode_special_tokens = specials_as_text
        if not use_word_encoder:
            return [
                _encode_text(text, worker_state["tokenizer"])
                for text in texts.to_pylist()
            ]
        if "words" not in worker_state:
            worker_state["words"] = CachedWordEncoder(worker_state["tokenizer"])
        return worker_state["words"].encode(texts)

    @F.arrow_udf("array<binary>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        sequences = (
            ids + end_token
            for rows in iter_chunks(texts, LOOKUP_BYTES)
            for ids in encode(texts[rows])
        )
        return pa.array(
            [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in sequences
            ]
        )

    start = (F.col("piece").cast("long") * max_tokens).alias("start")
    length = (F.length("ids") / ID_BYTES).cast("long").alias("length")
    pieces = documents.select(
        "doc_id",
        F.posexplode(tokenize_and_split(sanitize_utf8("text"))).alias("piece", "ids"),
    )
    return pieces.select("doc_id", "piece", start, length, "ids")


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether a tokenizer uses the exact pipeline that makes a word's ids independent of case and context.

    This inspects the config, since no sample text could prove that there is no phrase-level rule. Added tokens must
    neither span words nor occur inside a plain word, and the model must not use BPE dropout.
    """
    config = json.loads(tokenizer.to_str())
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            map(
                _is_standalone_token,
                [*added_tokens, *map(tokenizer.normalizer.normalize_str, added_tokens)],
            )
        )
    )


def _is_standalone_token(token: str) -> bool:
    return token.split() == [token] and not set(token) <= set(
        LATIN_LETTERS + PUNCTUATION
    )


def _encode_text(text: str, tokenizer: Tokenizer) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
