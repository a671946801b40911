import math
import struct
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableaudit.llm.jobs import mixed_documents
from tableaudit.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, make_random_text, with_conflicting_columns
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
    sql_rows,
)


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' ELSE 'code' END source"
    return spark.range(20_000).selectExpr(
        "id doc_id", "'same text' text", source_expr, "if(id < 16000, 10, 40) n_chars"
    )


def quantile(mean, level):
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(10_000)
    )
    return (
        next(count for count, cdf in enumerate(accumulate(pmf)) if cdf > level)
        if mean
        else 0
    )


def expected_copies(rows, epochs):
    """Return the expected (doc_id, copy) pairs for the given documents, ordered by shuffle key."""

    def chained_hash(*parts):
        return reduce(
            lambda seed, part: seed if part is None else xxh64_intdigest(part, seed),
            parts,
            42,
        )

    sizes, sort_keys = Counter(), []
    for *_, source, n_chars in rows:
        sizes[source] += n_chars or 0
    for doc_id, text, _, source, _ in rows:
        rate = (
            epochs
            * sizes.total()
            / math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
        )
        parts = None if doc_id is None else struct.pack("<q", doc_id), (
            None if text is None else text.encode()
        )
        doc_hash = struct.pack("<Q", chained_hash(struct.pack("<i", 0), *parts))
        for copy in range(
            1, 1 + quantile(rate, (chained_hash(doc_hash) >> 11) / 2**53)
        ):
            sort_keys.append(
                (chained_hash(doc_hash, struct.pack("<i", copy)) ^ 2**63, doc_id, copy)
            )
    return [key[1:] for key in sorted(sort_keys)]


def test_poisson_quantile_inverts_cdf_including_large_means(frame):
    cases = [
        (mean, level)
        for mean in (0.0, 0.01, 1.0, 7.5, 2_000.0)
        for level in (1e-9, 0.3, 0.5, 0.995, 1 - 1e-9)
    ]
    result = frame("mean double, level double", cases).select(
        "*", poisson_quantile(F.col("mean"), F.col("level"))
    )
    assert set(collect_row_multiset(result)) == {
        (*case, quantile(*case)) for case in cases
    }


def test_mix_matches_source_weights_with_poisson_copy_counts(corpus):
    mixed_df = mix_sources(corpus, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    sizes = collect_by_key(
        mixed_df.groupBy("source").sum("n_chars"), "source", "sum(n_chars)"
    )
    assert sizes == pytest.approx({"web": 160_000, "books": 480_000}, rel=0.03)

    copies = (
        mixed_df.filter("source = 'books'")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("copy")))
        .collect()
    )
    assert all(
        copy_numbers == list(range(1, len(copy_numbers) + 1))
        for _, copy_numbers in copies
    )
    counts = [len(copy_numbers) for _, copy_numbers in copies] + [0] * (
        3_000 - len(copies)
    )
    assert (np.mean(counts), np.var(counts)) == pytest.approx((4, 4), rel=0.1)


def test_shuffle_order_depends_on_seed_but_not_partitioning(corpus, as_if_large):
    def collect_mixed_ids(df, seed):
        return [
            row.doc_id for row in mix_sources(df, seed=seed).select("doc_id").collect()
        ]

    ids = collect_mixed_ids(corpus, 0)
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.03
    assert np.mean(np.diff(ids) == 0) < 0.001
    assert (
        collect_mixed_ids(corpus.repartition(3), 0)
        == ids
        != collect_mixed_ids(corpus, 1)
    )


def test_mix_is_globally_sorted_into_balanced_shards_of_target_size(corpus):
    mixed_df = mix_sources(corpus, {"web": 1}, shard_rows=1_500)
    assert "rangepartitioning" not in get_physical_plan(mixed_df)
    keys, partition_ids = np.array(
        mixed_df.select("shuffle_key", F.spark_partition_id()).collect()
    ).T
    assert (keys[:-1] < keys[1:]).all()
    sizes = np.bincount(partition_ids)
    expected_size = 32_000 / 22
    # Chi-squared critical value at p = 0.001 for uniform assignment to 22 shards.
    assert (
        len(sizes) == 22 and ((sizes - expected_size) ** 2 / expected_size).sum() < 46.8
    )


def test_default_weight_is_sqrt_of_source_size_including_null_source(frame):
    df = frame(
        "source string, n_chars long",
        [("a", 900), ("a", None), (None, 100), ("b", None), ("b", -5)],
    )
    assert collect_by_key(
        compute_repetition_rates(df),
        "source",
        "size",
        "target_share",
        "repetition_rate",
    ) == {
        "a": (900, 0.75, pytest.approx(750 / 900)),
        None: (100, 0.25, 2.5),
        "b": (0, 0, 0),
    }


def test_edge_case_rows_are_copied_unchanged(frame):
    rows = [
        (None, None, None, None, 5),
        (1, "", None, "a", None),
        *[(2, make_random_text(0, 50_000), "en", "a", 5)] * 2,
    ]
    input_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, rows), "rate", "source_key", "copy", "shuffle_key"
    )
    mixed_df = mix_sources(input_df, epochs=20)
    assert mixed_df.columns == [*input_df.columns, "repetition_rate"]
    added_columns = ("copy", "shuffle_key", "repetition_rate")
    assert set(collect_row_multiset(mixed_df.drop(*added_columns))) == set(
        collect_row_multiset(input_df.drop(*added_columns))
    )
    assert collect_row_multiset(mixed_df, "doc_id", "copy") == Counter(
        expected_copies(rows, epochs=20)
    )


def test_job_copies_and_order_match_python_reference(spark, sample_dir):
    mixed_df = mixed_documents(spark, sample_dir).select("doc_id", "copy")
    assert mixed_df.collect() == expected_copies(
        sql_rows(sample_dir, "FROM documents"), epochs=1
    )


def test_empty_input_or_no_matching_weights_returns_no_rows(documents, corpus):
    assert mix_sources(documents([])).isEmpty()
    assert mix_sources(corpus, {"absent": 1}).isEmpty()
    assert mix_sources(corpus, {}).isEmpty()


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, {"web": -1})
