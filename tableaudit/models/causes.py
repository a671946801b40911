"""Root cause analysis of integrity failures by table, record type, zone and time.

A *pattern* fixes some of these dimensions and leaves the others as wildcards (null). A pattern is a candidate cause
only if its sets fail significantly more often than the rest of each parent pattern, so a bad day is reported
once and not once per record type. Every set is then attributed to the most severe candidate that it matches, and
candidates that are no longer significant on their remaining sets are dropped. The causes therefore never overlap.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_date
from tableaudit.functions.scalars import map_lookup, explode_literals
from tableaudit.operators.ordered import aggregate_preceding_rows
from tableaudit.operators.skew import lookup_join
from tableaudit.sources.workspace import materialize

# A pattern's bitmask ("shape") is the sum of the flags of its fixed dimensions. Fixing a day also fixes its month.
DIMENSION_FLAGS = {"table_name": 1, "rr_type": 2, "zone_id": 4, "month": 8, "day": 16}
N_MASKS = 2 ** len(DIMENSION_FLAGS)
GROUPING_MASKS = [
    mask
    for mask in range(N_MASKS)
    if mask & DIMENSION_FLAGS["month"] or not mask & DIMENSION_FLAGS["day"]
]
# Family-wise error rate: the chance that noise yields any cause. The threshold rises with the number of patterns.
FALSE_ALARM_RATE = 0.05
# With enough sets any difference is significant, so a cause must also reach this ratio of failure rates.
MIN_RISK_RATIO = 2.0
# Severity is smoothed with this many passing sets, so that a tiny pattern cannot outrank a well-supported one.
PRIOR_SETS = 20
COUNT_BITS = 32


def explain_failure_causes(
    check_results: DataFrame, time_zone: str = UTC_ZONE
) -> DataFrame:
    """The causes of each check's failures, largest first, followed by one row for all other sets.

    Args:
        cases: One row per check and set: ``check_name``, ``table_name``, ``rr_type``, ``zone_id``,
            ``first_seen`` and whether it ``failed``.
        time_zone: The zone whose days and months can be causes. In another, a day's outage is split over two days.

    Returns:
        Per check and cause: its ``place``, which equally large causes share, the attributes that it fixes, its sets,
        their failures and ``failure_rate``, the ``lift`` over the check's overall rate, and the ``share`` of all
        failures. There is no limit to the number of causes.
    """
    day = epoch_to_date("first_seen", time_zone).alias("day")
    projected = check_results.select(
        "check_name", "table_name", "rr_type", "zone_id", day, "failed"
    )
    group_counts = materialize(
        _aggregate_by_attributes(materialize(projected, "integrity-cases")),
        "integrity-cells",
    )
    # The counts are small enough for one task to read, but each row explodes into one row per grouping mask.
    group_counts = group_counts.repartition(
        check_results.sparkSession.sparkContext.defaultParallelism, *DIMENSION_FLAGS
    )
    non_null_mask = sum(
        F.col(name).isNotNull().cast("int") * flag
        for name, flag in DIMENSION_FLAGS.items()
    )
    matches = (
        group_counts.withColumn("shape", explode_literals(GROUPING_MASKS))
        .filter(F.col("shape").bitwiseAND(non_null_mask) == F.col("shape"))
        .withColumn("pattern", _build_pattern(F.col("shape")))
    )
    patterns = materialize(_aggregate_by_pattern(matches), "integrity-patterns")
    # By the Chernoff bound, a log-likelihood ratio (LLR) of x or more occurs by chance less than once in e ** x tests.
    min_llr = F.log(
        _build_check_aggregates(patterns, tests=F.count("*"))["tests"]
        / FALSE_ALARM_RATE
    )
    candidates = materialize(
        _select_candidate_patterns(patterns, min_llr), "integrity-candidates"
    )
    # Pack severity and mask into one number, so that max() picks a candidate without sorting or ties.
    priority = F.floor(F.col("severity") * 2**40) * N_MASKS + F.col("shape")
    attributed = (
        lookup_join(
            matches.withColumn("key", _pattern_join_key("pattern")), candidates, "key"
        )
        .filter(F.col("pattern") == F.col("candidate"))
        .groupBy(*group_counts.columns)
        .agg(_build_pattern(F.max(priority) % N_MASKS).alias("pattern"))
    )
    causes = materialize(_aggregate_by_pattern(attributed), "integrity-causes")
    return _rank_causes(
        materialize(_merge_insignificant_causes(causes, min_llr), "integrity-causes")
    )


def _aggregate_by_attributes(check_results: DataFrame) -> DataFrame:
    """Count sets and failures by dimension. Zones with under two failures cannot form a pattern, so they are pooled."""
    zone_failures = (
        check_results.filter("failed")
        .dropna(subset="zone_id")
        .groupBy("zone_id")
        .count()
    )
    candidate_zones = materialize(
        zone_failures.filter(F.col("count") > 1), "integrity-suspects"
    )
    return (
        lookup_join(check_results, candidate_zones, "zone_id")
        .withColumn("zone_id", F.when(F.col("count").isNotNull(), F.col("zone_id")))
        .withColumn("month", F.trunc("day", "month"))
        .groupBy("check_name", *DIMENSION_FLAGS)
        .agg(F.count("*").alias("n_sets"), F.count_if("failed").alias("n_failed"))
    )


def _build_check_aggregates(df: DataFrame, **agg_exprs: Column) -> Mapping[str, Column]:
    """Collect per-check aggregates and return them as lookup expressions keyed on ``check_name``."""
    rows = (
        df.groupBy("check_name")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .collect()
    )
    return {
        name: (
            map_lookup("check_name", {row.check_name: row[name] or 0 for row in rows})
            if rows
            else F.lit(0)
        )
        for name in agg_exprs
    }


def _pattern_join_key(pattern_col: str) -> Column:
    """Hash a pattern into a join key. ``xxhash64`` skips nulls, so each dimension's null flag is hashed as well."""
    return F.xxhash64(
        pattern_col, *(F.col(pattern_col)[name].isNull() for name in DIMENSION_FLAGS)
    )


def _build_pattern(mask: Column) -> Column:
    """Build the row's pattern for ``mask`` as a struct, so that its null wildcards compare equal."""
    fields = (
        F.when(mask.bitwiseAND(flag) > 0, F.col(name)).alias(name)
        for name, flag in DIMENSION_FLAGS.items()
    )
    return F.struct("check_name", *fields)


def _is_baseline_pattern() -> Column:
    """Return whether the row's pattern is all wildcards, and so matches all sets of its check."""
    return F.col("pattern") == _build_pattern(F.lit(0))


def _aggregate_by_pattern(df: DataFrame) -> DataFrame:
    group_cols = ["check_name", *DIMENSION_FLAGS]
    grouped = df.select("pattern.*", "n_sets", "n_failed").groupBy(group_cols)
    totals = grouped.agg(
        F.sum("n_sets").alias("n_sets"), F.sum("n_failed").alias("n_failed")
    )
    return totals.withColumn("pattern", F.struct(group_cols))


def _select_candidate_patterns(patterns: DataFrame, min_llr: Column) -> DataFrame:
    """Select the patterns that are significant against every parent, plus the baseline pattern at severity 0."""
    failing = patterns.filter(F.col("n_failed") > 1)
    keyed = failing.select(
        _pattern_join_key("pattern"), "pattern", "n_sets", "n_failed"
    )
    parents = keyed.toDF("key", "found", "wider_sets", "wider_failed")
    complement_counts = F.col("wider_failed") - F.col("n_failed"), F.col(
        "wider_sets"
    ) - F.col("n_sets")
    child_parent_pairs = (
        failing.withColumn(
            "kept",
            explode_literals(
                sum(DIMENSION_FLAGS.values()) - flag
                for flag in DIMENSION_FLAGS.values()
            ),
        )
        .withColumn("wider", _build_pattern(F.col("kept")))
        .filter(F.col("wider") != F.col("pattern"))
    )
    tested = (
        lookup_join(
            child_parent_pairs.withColumn("key", _pattern_join_key("wider")),
            parents,
            "key",
        )
        .filter(F.col("wider") == F.col("found"))
        .groupBy(
            "pattern",
            (F.col("n_failed") / (F.col("n_sets") + PRIOR_SETS)).alias("severity"),
        )
        .agg(
            F.bool_and(_has_higher_failure_rate(*complement_counts, min_llr)).alias(
                "stands_out"
            )
        )
    )
    baselines = patterns.filter(_is_baseline_pattern()).select("pattern", F.lit(0.0))
    candidates = tested.filter("stands_out").drop("stands_out").union(baselines)
    return candidates.select(_pattern_join_key("pattern"), "*").toDF(
        "key", "candidate", "severity"
    )


def _has_higher_failure_rate(
    n_other_failed: Column, n_other_sets: Column, min_llr: Column
) -> Column:
    """Return whether the row's sets fail significantly more often than the other sets, by a likelihood-ratio test."""
    n_failed = F.col("n_failed")
    n_sets = F.col("n_sets")
    separate_loglik = _log_likelihood(n_failed, n_sets) + _log_likelihood(
        n_other_failed, n_other_sets
    )
    pooled_loglik = _log_likelihood(n_failed + n_other_failed, n_sets + n_other_sets)
    meets_risk_ratio = n_failed / n_sets >= MIN_RISK_RATIO * F.try_divide(
        n_other_failed, n_other_sets
    )
    return meets_risk_ratio & (separate_loglik - pooled_loglik >= min_llr)


def _log_likelihood(n_failed: Column, n_sets: Column) -> Column:
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, n_sets)))
        for count in (n_failed, n_sets - n_failed)
    )


def _merge_insignificant_causes(causes: DataFrame, min_llr: Column) -> DataFrame:
    """Merge each cause into the baseline unless its attributed sets fail significantly more often."""
    baseline = _build_check_aggregates(
        causes,
        **{
            name: F.sum(F.when(_is_baseline_pattern(), F.col(name)))
            for name in ("n_failed", "n_sets")
        },
    )
    is_significant = _has_higher_failure_rate(
        baseline["n_failed"], baseline["n_sets"], min_llr
    )
    merged_pattern = F.when(is_significant, F.col("pattern")).otherwise(
        _build_pattern(F.lit(0))
    )
    return _aggregate_by_pattern(causes.withColumn("pattern", merged_pattern))


def _rank_causes(causes: DataFrame) -> DataFrame:
    totals = _build_check_aggregates(
        causes,
        n_failed=F.sum("n_failed"),
        n_sets=F.sum("n_sets"),
        n_causes=F.count("*"),
    )
    size_counts = (
        causes.filter(~_is_baseline_pattern()).groupBy("check_name", "n_failed").count()
    )
    with_sort_key = size_counts.withColumn("position", -F.col("n_failed"))
    cumulative = aggregate_preceding_rows(
        with_sort_key,
        "position",
        F.sum,
        {"n_larger": "count"},
        ["check_name"],
        COUNT_BITS,
    )
    join_key = F.concat_ws(" ", "check_name", "n_failed").alias("size")
    rank_lookup = materialize(
        cumulative.select(join_key, "n_larger"), "integrity-places"
    )
    rank = F.when(_is_baseline_pattern(), totals["n_causes"]).otherwise(
        F.zeroifnull("n_larger") + 1
    )
    share = F.try_divide("n_failed", totals["n_failed"])
    return lookup_join(causes.select("*", join_key), rank_lookup, "size").select(
        "check_name",
        rank.cast("int").alias("place"),
        F.when(_is_baseline_pattern(), "all other sets")
        .otherwise(_describe_pattern())
        .alias("cause"),
        *DIMENSION_FLAGS,
        "n_sets",
        "n_failed",
        (F.col("n_failed") / F.col("n_sets")).alias("failure_rate"),
        (share * totals["n_sets"] / F.col("n_sets")).alias("lift"),
        share.alias("share"),
    )


def _describe_pattern() -> Column:
    values_by_prefix = {
        "in ": F.col("table_name"),
        "of type ": F.col("rr_type"),
        "of zone ": F.col("zone_id"),
        "first seen in ": F.when(
            F.col("day").isNull(), F.date_format("month", "yyyy-MM")
        ),
        "first seen on ": F.col("day"),
    }
    phrases = (
        F.concat(F.lit(prefix), value.cast("string"))
        for prefix, value in values_by_prefix.items()
    )
    return F.concat_ws(" ", F.lit("sets"), *phrases)
