"""Mix sources to target weights using Poisson replication.

A source's repetition rate is its target size in the mix divided by its actual size. Each document's copy count is
Poisson-distributed with that mean. The count is drawn by inverse transform sampling from a hash of the document,
so it needs no coordination between tasks and is deterministic across task retries.

Copies are ordered by a second hash. Because that hash is uniform, it can be range-partitioned without a sampling
pass, so the texts are read once and shuffled once.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.scalars import map_lookup
from tableaudit.llm.columns import let, uniform
from tableaudit.operators.skew import lookup_join
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize

SMOOTHING_EXPONENT = 0.5
SHARD_ROWS = 100_000


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    size: Column | str = "n_chars",
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Resample and globally shuffle ``documents`` so that each ``source`` matches its weight in expectation.

    See ``compute_repetition_rates`` for ``weights``, ``epochs`` and ``size``. Adds or overwrites three columns: the
    source's ``repetition_rate``, ``copy`` (one-based) and ``shuffle_key``, the sort key of the result. The rows and
    their order depend on ``seed``, ``doc_id`` and ``text``, not on partitioning. Rows with a null id or a null or
    empty text are sampled normally, and duplicate rows get the same copy count and keys. Texts are never truncated,
    and empty input returns no rows.

    The result uses the session's shuffle partition count, or more if expected rows per partition exceed ``shard_rows``.
    """
    key_col = get_unused_column_name(documents, "source_key")
    rate_col = get_unused_column_name(documents, "rate")
    source_stats = compute_repetition_rates(documents, weights, epochs, size)
    rates = source_stats.select(F.xxhash64("source"), "repetition_rate").toDF(
        key_col, rate_col
    )
    with_rates = lookup_join(
        documents.withColumn(key_col, F.xxhash64("source")), rates, key_col
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    n_copies = poisson_quantile(F.col(rate_col), uniform(doc_hash))
    copies = with_rates.withColumn(
        "copy",
        F.explode(let(n_copies, lambda n: F.when(n > 0, F.sequence(F.lit(1), n)))),
    )
    keyed = copies.withColumns(
        {
            "repetition_rate": F.col(rate_col),
            "shuffle_key": F.xxhash64(doc_hash, "copy"),
        }
    )
    expected_rows = (
        source_stats.agg(F.sum(F.col("n_rows") * F.col("repetition_rate"))).first()[0]
        or 0
    )
    n_partitions = max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(expected_rows / shard_rows),
    )
    return _repartition_and_sort_by_hash(
        keyed.drop(key_col, rate_col), "shuffle_key", n_partitions
    )


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    size: Column | str = "n_chars",
) -> DataFrame:
    """Compute ``n_rows``, ``size``, ``target_share`` and the required ``repetition_rate`` for each ``source``.

    The mix is ``epochs`` times as large as the corpus, measured by ``size``; null and negative sizes count as 0.
    ``weights`` are normalized to sum to 1 over sources with a positive size, and unlisted sources get zero weight.
    By default, each source is weighted by the square root of its size, which upsamples small sources, and null is
    treated as a regular source.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights must not be negative")
    aggregations = F.count("*").alias("n_rows"), F.sum(
        F.greatest(size, F.lit(0))
    ).alias("size")
    sizes = documents.groupBy("source").agg(*aggregations)
    if weights is None:
        weight = F.pow("size", SMOOTHING_EXPONENT)
    else:
        weight = F.when(
            F.col("size") > 0,
            map_lookup(
                "source", {name: float(value) for name, value in weights.items()}
            ),
        )
    weighted = materialize(sizes.withColumn("weight", weight), "source-sizes")
    # Sum the weights as decimals, because a floating-point sum would depend on row order.
    total_size, total_weight = weighted.agg(
        F.sum("size"), F.sum(F.col("weight").cast("decimal(38,18)"))
    ).first()
    share = F.coalesce(
        F.try_divide("weight", F.lit(float(total_weight or 0))), F.lit(0.0)
    )
    rate = F.coalesce(
        F.try_divide(share * (epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return weighted.select(
        "source",
        "n_rows",
        "size",
        share.alias("target_share"),
        rate.alias("repetition_rate"),
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The tail probability beyond the last term
    is below double precision.
    """

    def add_term(state: Column, count: Column) -> Column:
        remaining_mass = state["left"] - F.exp(state["log_term"])
        quantile = F.when(remaining_mass >= 0, count).otherwise(state["count"])
        return _poisson_state(
            remaining_mass, state["log_term"] + F.log(mean / count), quantile
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 10).cast("int"))
    return F.aggregate(
        counts,
        _poisson_state(probability, -mean, F.lit(0)),
        add_term,
        lambda state: state["count"],
    )


def _repartition_and_sort_by_hash(
    df: DataFrame, hash_col: str, n_partitions: int
) -> DataFrame:
    high_bits = F.shiftright(hash_col, 32) + 2**31
    return df.repartitionById(
        n_partitions, F.shiftright(high_bits * n_partitions, 32).cast("int")
    ).sortWithinPartitions(hash_col)


def _poisson_state(remaining_mass: Column, log_term: Column, count: Column) -> Column:
    return F.struct(
        remaining_mass.alias("left"), log_term.alias("log_term"), count.alias("count")
    )
