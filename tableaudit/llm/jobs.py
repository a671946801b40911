"""Named jobs that run the corpus operators on a data directory."""

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import quality
from tableaudit.llm.decontamination import find_leaks, count_leaks_by_item
from tableaudit.llm.divergence import MIN_DOCUMENTS, compute_source_divergence
from tableaudit.llm.extraction import extract_main_text, fit_extractor
from tableaudit.llm.language import fit_dictionaries, identify_languages
from tableaudit.llm.line_dedup import MIN_BLOCK_CHARS, remove_repeated_blocks
from tableaudit.llm.mixing import mix_sources
from tableaudit.llm.packing import (
    END_ID,
    SEQUENCE_TOKENS,
    pack_documents,
    assign_pieces_to_sequences,
)
from tableaudit.llm.pseudonyms import pseudonymize
from tableaudit.llm.resampling import (
    SAMPLE_PERCENT,
    filter_sampled_documents,
    importance_sample,
)
from tableaudit.llm.simhash import MAX_DISTANCE, cluster_by_simhash
from tableaudit.llm.tables import read_table
from tableaudit.llm.tokens import token_pieces
from tableaudit.llm.top_k import quantize, top_k_search
from tableaudit.llm.url_filter import ALLOW, BLOCK, classify_urls
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.workspace import materialize

# For testing only: anyone who knows this passphrase can recover the original values.
SAMPLE_PASSPHRASE = "sample-passphrase"
# By default, jobs load this tokenizer file from the directory set in the environment variable.
TOKENIZER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_NAME = "word_bpe_49k.json"
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, passphrase: str = SAMPLE_PASSPHRASE
) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms."""
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), passphrase)
    return pseudonymized.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    deduplicated = remove_repeated_blocks(
        read_table(spark, data_dir, "documents"), min_block_chars
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed_lines")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy.

    ``lang_pred`` is the top prediction and ``score`` its margin. ``lang_accepted`` is ``und`` if the margin is too low.
    """
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_dictionaries(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout, "best_language", "margin", "language"
    ).toDF("doc_id", "held_out", "lang_pred", "score", "lang_accepted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item it contains."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of documents that would be dropped for each leaked benchmark item."""
    return count_leaks_by_item(
        benchmark_leaks(spark, data_dir),
        read_table(spark, data_dir, "documents").count(),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, reject_share: float | None = None
) -> DataFrame:
    """Score each document's quality. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    ranker = train_quality_ranker(documents, read_table(spark, data_dir, "labels"))
    strengths = materialize(
        documents.select("doc_id", ranker.strength("text").alias("strength")),
        "strengths",
    )
    cutoff = quality.compute_quantile_cutoff(
        strengths.select("strength"), ranker, reject_share
    )
    score = quality.quality_score(strengths["strength"], cutoff)
    return strengths.select(
        "doc_id",
        _is_quality_holdout(),
        score,
        (score >= quality.PASS_SCORE).cast("int"),
    ).toDF("doc_id", "held_out", "score", "predicted")


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    weights: str | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build a shuffled training mix from a JSON object of source weights (default: square root of source size)."""
    source_weights = json.loads(weights) if weights else None
    return mix_sources(
        read_table(spark, data_dir, "documents"), source_weights, epochs, seed=seed
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page URL using a Parquet table of ``rule`` and ``verdict`` (default: ``URL_RULES``)."""
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        rules = create_literal_df(
            spark, URL_RULES.items(), "rule string, verdict string"
        )
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_divergences(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Compute pairwise source divergence and each source's most overrepresented terms, per language."""
    return compute_source_divergence(
        read_table(spark, data_dir, "documents"), min_documents
    )


def importance_ranks(
    spark: SparkSession,
    data_dir: str,
    percent: int = SAMPLE_PERCENT,
    max_words: int = 1,
) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those selected by importance sampling."""
    documents = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return importance_sample(documents, target, percent, max_words=max_words).drop(
        "n_words"
    )


def resampled_documents(
    spark: SparkSession,
    data_dir: str,
    percent: int = SAMPLE_PERCENT,
    max_words: int = 1,
) -> DataFrame:
    """Return the documents sampled by ``importance_ranks``, with all their columns."""
    ranks = importance_ranks(spark, data_dir, percent, max_words)
    return filter_sampled_documents(read_table(spark, data_dir, "documents"), ranks)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    specials_as_text: bool = False,
) -> DataFrame:
    """Pack all documents into training sequences of token ids, recording the span of each document piece."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents,
        tokenizer_file or _default_tokenizer_path(),
        capacity,
        END_ID,
        specials_as_text,
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = token_pieces(
        documents, tokenizer_file or _default_tokenizer_path(), capacity, END_ID
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def train_quality_ranker(documents: DataFrame, labels: DataFrame) -> quality.Ranker:
    """Train the quality ranker on all labels outside the 25% holdout set."""
    return quality.fit_ranker(
        documents, quality.build_preference_pairs(labels.filter(~_is_quality_holdout()))
    )


def _default_tokenizer_path() -> str:
    if TOKENIZER_VARIABLE not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set {TOKENIZER_VARIABLE} to the folder with {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ[TOKENIZER_VARIABLE], TOKENIZER_NAME)


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
