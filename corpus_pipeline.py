"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the session, the previous stage's output and the data directory, from which it may read ``labels`` or
``benchmark``. All but the last preserve the input columns, including extra ones. Every stage returns an empty result
for empty input. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit import cli
from tableaudit.llm.decontamination import drop_leaks
from tableaudit.llm.jobs import train_quality_ranker
from tableaudit.llm.line_dedup import remove_repeated_blocks
from tableaudit.llm.mixing import mix_sources
from tableaudit.llm.quality import drop_low_quality
from tableaudit.llm.simhash import drop_near_duplicates
from tableaudit.llm.tables import read_table
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker, including those with null or blank text.

    Texts are scored without truncation. Ties at the cutoff are kept, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_quality_ranker(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks found in an earlier document, update ``n_chars`` on changed rows, and drop those left blank.

    Rows with null or empty text or a null id are unchanged. Texts are compared without truncation. Rows with the same
    id are not compared with each other, so duplicate rows all get the same result.
    """
    removed_col = get_unused_column_name(docs, "removed_lines")
    is_trimmed = F.size(removed_col) > 0
    df = remove_repeated_blocks(docs, output=removed_col).filter(
        ~is_trimmed | F.col("text").rlike(r"(?U)\S")
    )
    return df.withColumn(
        "n_chars", F.when(is_trimmed, F.length("text")).otherwise(F.col("n_chars"))
    ).drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null and blank texts form one group. Null ids sort last, id ties are broken by a hash of the text, and only one copy
    of a duplicate row is kept. Texts are not truncated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept, and texts are searched without truncation. The containment threshold is inclusive.
    Duplicate rows are kept or dropped together.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the result.

    Null is treated as its own source, and a null ``n_chars`` counts as 0. Null, empty and long texts are copied
    unchanged. Duplicate rows are sampled identically, and their matching copies sort next to each other.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(
            {"run": run}, "corpus_pipeline.py", "Turn documents into a training mix."
        )
    )
