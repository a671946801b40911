"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is compressed with each
dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too low.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tableaudit.llm.columns import sanitize_utf8
from tableaudit.llm.sampling import stratified_sample
from tableaudit.sources.frames import get_unused_column_name

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
DICTIONARY_BYTES = 65_536
MAX_LANGUAGES = 1_000
MIN_MARGIN = 0.02
# Compress long texts in chunks; otherwise matches within the text would soon outnumber dictionary matches.
PIECE_BYTES = 8_192
COMPRESSION_LEVEL, MIN_MATCH = 6, 4
WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
PREDICTION_TYPE = pa.struct([("best_language", pa.string()), ("margin", pa.float64())])


def fit_dictionaries(
    examples: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from up to ``sample_size`` full texts each, most frequent language first.

    Rows with a null language or no letters are ignored, and duplicate texts count once. Because the dictionaries
    are broadcast, more than ``max_languages`` languages raises ``ValueError``.
    """
    labelled = examples.select("lang", sanitize_utf8("text").alias("text")).dropna()
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all languages"
        )

    def build_dictionary(group: pa.Table) -> pa.Table:
        doc_freq = Counter(
            word for text in group["text"] for word in set(_words(text.as_py()))
        )
        # Put frequent words last, since references to the end of a dictionary are the cheapest to encode.
        sorted_words = sorted(
            doc_freq, key=lambda word: (doc_freq[word], -len(word), word)
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "content": [_encode_words(sorted_words)[-dictionary_bytes:]],
            }
        )

    sample = stratified_sample(
        labelled.where(F.col("text").rlike(r"\p{L}")), "lang", counts, sample_size
    )
    contents = dict(
        sample.groupBy("lang")
        .applyInArrow(build_dictionary, "lang string, content binary")
        .collect()
    )
    return {
        language: bytes(contents[language])
        for language in counts
        if language in contents
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``best_language``, ``margin`` and ``language`` columns, predicted from each document's full text.

    The margin (0 to 1) is the relative reduction in compressed size over the runner-up. ``language`` is the top
    prediction, or ``und`` if the margin is below ``min_margin``. Ties go to the earlier dictionary with a margin of
    0, and a single dictionary gives a margin of 1. If there are no dictionaries, or the text is null or has no letters,
    both language columns are ``und`` and the margin is 0. Only ``text`` is read, so duplicate rows get the same result.
    Existing columns with the same names are overwritten, and empty input returns no rows.
    """
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _build_compressor(content)
            for language, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            yield pa.array(
                [_predict_language(text.as_py(), compressors) for text in texts],
                PREDICTION_TYPE,
            )

    prediction_col = get_unused_column_name(documents, "guess")
    best = F.col(prediction_col)["best_language"]
    margin = F.col(prediction_col)["margin"]
    accepted = F.when(margin >= min_margin, best).otherwise(UNDETERMINED)
    predictions = documents.withColumn(
        prediction_col, predict_batches(sanitize_utf8("text"))
    )
    return predictions.withColumns(
        {"best_language": best, "margin": margin, "language": accepted}
    ).drop(prediction_col)


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=PIECE_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=MIN_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    words = _words(text)
    if not words or not compressors:
        return UNDETERMINED, 0.0
    encoded = _encode_words(words)
    chunks = [
        encoded[start : start + PIECE_BYTES]
        for start in range(0, len(encoded), PIECE_BYTES)
    ]
    sizes = {
        lang: sum(len(compressor.compress(chunk)) for chunk in chunks)
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0
