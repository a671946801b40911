"""Referential integrity checks between sets and their child and link rows, in both directions.

Child rows are passed as one DataFrame per side with a ``table_name`` column. They are aggregated to one row per set
before any join, so a set with many child rows costs no more to check than a set with one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_date
from tableaudit.functions.scalars import map_lookup
from tableaudit.operators.skew import find_hot_keys, skew_join
from tableaudit.sources.frames import union_all
from tableaudit.spec import Side

SIGNED = "SIGNED"
UNSIGNED = "UNSIGNED"
MISSING_PAYLOAD = "MISSING_PAYLOAD"
UNMAPPED_TYPE = "UNMAPPED_TYPE"
UNLINKED = "UNLINKED"
NOT_FOUND = "NOT_FOUND"


def route_by_type(sets: DataFrame, side: Side) -> DataFrame:
    """Add ``route``: the payload table for the set's record type, or null if the type is unmapped."""
    return sets.withColumn("route", map_lookup("rr_type", side.routes))


def classify_sets(sets: DataFrame, children: DataFrame, side: Side) -> DataFrame:
    """Add each set's ``route`` and ``outcome``: UNMAPPED_TYPE, MISSING_PAYLOAD, SIGNED or UNSIGNED.

    Only rows in the routed table count as payload; a set without them is MISSING_PAYLOAD even if signed. Callers
    that do not need the signing status can omit the signatures from ``children``.
    """
    table_flags = {table: 1 << index for index, table in enumerate(side.children)}
    presence_mask = F.bit_or(map_lookup("table_name", table_flags)).alias("flags")
    # Spark preserves bucketing across a union only if the key has a new name in every input.
    per_set = (
        children.withColumnRenamed("set_id", "owner")
        .groupBy("owner")
        .agg(presence_mask)
        .toDF("id", "flags")
    )

    def has_no_rows_in(table: Column) -> Column:
        return F.zeroifnull("flags").bitwiseAND(map_lookup(table, table_flags)) == 0

    outcome = (
        F.when(F.col("route").isNull(), UNMAPPED_TYPE)
        .when(has_no_rows_in(F.col("route")), MISSING_PAYLOAD)
        .when(has_no_rows_in(F.lit(side.signatures)), UNSIGNED)
        .otherwise(SIGNED)
    )
    return (
        route_by_type(sets.join(per_set, "id", "left"), side)
        .withColumn("outcome", outcome)
        .drop("flags")
    )


def mark_missing_payload(sets: DataFrame, payload: DataFrame, side: Side) -> DataFrame:
    """Return the sets that have a route, with a ``missing`` flag for those without payload."""
    classified_sets = classify_sets(
        sets.filter(F.col("rr_type").isin(*side.routes)), payload, side
    )
    return classified_sets.select(
        *sets.columns, (F.col("outcome") == MISSING_PAYLOAD).alias("missing")
    )


def mark_linked(archive: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``linked``: whether any link row references the archived set."""
    linked_ids = (
        links.select(F.col("exp_set_id").alias("id"))
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    return archive.join(linked_ids, "id", "left").fillna({"linked": False})


def find_unlinked_sets(archive: DataFrame, links: DataFrame) -> DataFrame:
    """Return the archived sets that no link row references."""
    return mark_linked(archive, links).filter(~F.col("linked")).drop("linked")


def find_broken_sets(outcomes: DataFrame) -> DataFrame:
    """Return one row per set and ``fault`` (MISSING_PAYLOAD or UNLINKED), given sets with ``outcome`` and ``linked``."""
    faults = F.array(
        F.when(F.col("outcome") == MISSING_PAYLOAD, MISSING_PAYLOAD),
        F.when(~F.col("linked"), UNLINKED),
    )
    return outcomes.select("table_name", "id", F.explode(faults).alias("fault")).dropna(
        subset="fault"
    )


def find_orphan_rows(sets: DataFrame, children: DataFrame) -> DataFrame:
    """Return the row count and minimum id per child table and ``set_id`` with no matching set, including null."""
    # As in ``classify_sets``, renaming the key preserves bucketing across the union.
    grouped = children.withColumnRenamed("set_id", "owner").groupBy(
        "table_name", "owner"
    )
    child_stats = grouped.agg(F.count("*"), F.min("id")).toDF(
        "table_name", "set_id", "n_rows", "min_id"
    )
    return child_stats.join(
        sets.select(F.col("id").alias("set_id")), "set_id", "left_anti"
    )


def summarize_routes(sets: DataFrame, payload: DataFrame, side: Side) -> DataFrame:
    """Return each record type's route, set count, and counts of correctly routed and misplaced payload rows."""
    table_counts = (
        F.count_if(F.col("table_name") == table).alias(f"in_{table}")
        for table in side.payloads
    )
    per_set = payload.groupBy(F.col("set_id").alias("id")).agg(
        F.count("*").alias("n_rows"), *table_counts
    )
    n_routed_per_set = F.coalesce(
        *(
            F.when(F.col("route") == table, F.col(f"in_{table}"))
            for table in side.payloads
        )
    )
    n_routed = F.zeroifnull(F.sum(n_routed_per_set))
    return (
        route_by_type(sets.join(per_set, "id", "left"), side)
        .groupBy("rr_type", F.col("route").alias("routed_table"))
        .agg(
            F.count("*").alias("n_sets"),
            n_routed.alias("n_routed_rows"),
            (F.zeroifnull(F.sum("n_rows")) - n_routed).alias("n_misplaced_rows"),
        )
    )


def probe_sets(
    sets: DataFrame, children: DataFrame, linked_ids: DataFrame, side: Side
) -> DataFrame:
    """Return the child and link row counts and the ``outcome`` of each id, given ids with a ``found`` flag.

    ``linked_ids`` holds the ``id`` that each link row references on this side. A missing set has no route, so its
    orphaned payload rows count as misplaced.
    """
    table_counts = (
        F.count_if(F.col("table_name") == table).alias(f"in_{table}")
        for table in side.children
    )
    per_set = children.groupBy(F.col("set_id").alias("id")).agg(*table_counts)
    with_counts = (
        route_by_type(sets, side)
        .join(per_set, "id", "left")
        .join(linked_ids.groupBy("id").count(), "id", "left")
    )
    row_counts = {table: F.zeroifnull(f"in_{table}") for table in side.children}
    n_payload = sum(
        F.when(F.col("route") == table, row_counts[table]).otherwise(0)
        for table in side.payloads
    )
    outcome = _classify_outcome(
        F.col("found"),
        F.when(F.col("route").isNotNull(), n_payload),
        row_counts[side.signatures],
    )
    return with_counts.select(
        "id",
        "rr_type",
        n_payload.alias("n_payload"),
        (sum(row_counts[table] for table in side.payloads) - n_payload).alias(
            "n_misplaced"
        ),
        row_counts[side.signatures].alias("n_signatures"),
        F.zeroifnull("count").alias("n_links"),
        outcome.alias("outcome"),
    )


def summarize_set_ids(
    sets: DataFrame,
    children: DataFrame,
    linked_ids: DataFrame,
    side: Side,
    is_single_id: bool = False,
) -> DataFrame:
    """Return the ``outcome``, ``linked`` flag and row counts for every set id in a side's tables, including null.

    ``linked_ids`` holds the ``id`` that each link row references on this side. The tables are unioned to preserve
    their bucketing, which a full outer join would lose. Inputs known to have a single id need no grouping key.
    """
    columns = ["table_name", "named_id", "rr_type"]
    null_table = F.lit(None).cast("string")
    null_type = F.lit(None).cast("int")
    unioned = union_all(
        [
            sets.select(F.lit(side.sets), "id", "rr_type").toDF(*columns),
            children.select("table_name", "set_id", null_type).toDF(*columns),
            linked_ids.select(null_table, "id", null_type).toDF(*columns),
        ]
    )
    table = F.col("table_name")
    rr_type = F.max("rr_type")
    row_counts = {name: F.count_if(table == name) for name in side.tables}
    n_routed = F.coalesce(
        *(
            F.when(rr_type.isin(*types), row_counts[name])
            for name, types in side.payloads.items()
        )
    )
    n_links = F.count_if(table.isNull())
    summary = unioned.groupBy([] if is_single_id else ["named_id"]).agg(
        _classify_outcome(
            row_counts[side.sets] > 0, n_routed, row_counts[side.signatures]
        ).alias("outcome"),
        (n_links > 0).alias("linked"),
        sum(row_counts[name] for name in side.payloads).alias("n_payload"),
        row_counts[side.signatures].alias("n_signatures"),
        n_links.alias("n_links"),
        F.count("*").alias("n_rows"),
    )
    return summary.filter(F.col("n_rows") > 0).drop("named_id", "n_rows")


def _classify_outcome(
    is_found: Column, n_routed: Column, n_signatures: Column
) -> Column:
    """Return an id's outcome. ``n_routed`` is its row count in the routed table, or null if it has no route."""
    return (
        F.when(~is_found, NOT_FOUND)
        .when(n_routed.isNull(), UNMAPPED_TYPE)
        .when(n_routed == 0, MISSING_PAYLOAD)
        .when(n_signatures > 0, SIGNED)
        .otherwise(UNSIGNED)
    )


def reconcile_moves(live: DataFrame, archive: DataFrame, links: DataFrame) -> DataFrame:
    """Reconcile live ids with the archive through the link table and return those with a ``problem``.

    A valid id has link rows and is either still live or archived exactly once.
    """
    link_counts = (
        links.filter(F.col("set_id").isNotNull())
        .groupBy("set_id", "exp_set_id")
        .count()
    )
    archive_ids = archive.select(
        F.col("id").alias("exp_set_id"), F.lit(True).alias("in_archive")
    )
    joined = skew_join(
        link_counts,
        archive_ids,
        "exp_set_id",
        "left",
        find_hot_keys(links, "exp_set_id"),
    )
    live_ids = live.select(F.col("id").alias("set_id"), F.lit(True).alias("in_live"))
    per_set = (
        joined.unionByName(live_ids, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            (F.count("in_live") > 0).alias("is_live"),
            F.zeroifnull(F.sum("count")).alias("n_links"),
            F.count("in_archive").alias("n_archived"),
        )
    )
    is_live = F.col("is_live")
    n_archived = F.col("n_archived")
    problem = (
        F.when(F.col("n_links") == 0, "NEVER_SIGHTED")
        .when(~is_live & (n_archived == 0), "LOST")
        .when(is_live & (n_archived > 0), "STILL_LIVE")
        .when(n_archived > 1, "MANY_ARCHIVES")
    )
    return per_set.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def find_stale_sets(live: DataFrame, links: DataFrame) -> DataFrame:
    """Return the live sets that have sightings and whose ``last_seen`` is null or older than the latest one."""
    latest_sightings = links.groupBy(F.col("set_id").alias("id")).agg(
        F.max("seen").alias("last_sighting")
    )
    lag_seconds = F.col("last_sighting") - F.col("last_seen")
    return (
        live.join(latest_sightings.dropna(), "id")
        .filter(F.col("last_seen").isNull() | (lag_seconds > 0))
        .select(
            "id",
            "zone_id",
            "last_seen",
            "last_sighting",
            lag_seconds.alias("seconds_behind"),
        )
    )


def compute_daily_missing_rate(
    flagged_sets: DataFrame, baseline_days: int = 30, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Return the fraction of sets flagged ``missing`` per ``first_seen`` day and over the preceding ``baseline_days``."""
    daily_counts = (
        flagged_sets.filter(F.col("first_seen").isNotNull())
        .groupBy(epoch_to_date("first_seen", time_zone).alias("day"))
        .agg(F.count("*").alias("n_sets"), F.count_if("missing").alias("n_missing"))
    )
    # Replicate each day's counts to every later day whose baseline window includes it.
    exploded = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    current, baseline = (
        {
            name: F.sum(F.when(in_window, F.col(name)))
            for name in ("n_sets", "n_missing")
        }
        for in_window in (F.col("age") == 0, F.col("age") > 0)
    )
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            current["n_sets"].alias("n_sets"),
            current["n_missing"].alias("n_missing"),
            (current["n_missing"] / current["n_sets"]).alias("missing_rate"),
            (baseline["n_missing"] / baseline["n_sets"]).alias("baseline_rate"),
        )
        .filter(F.col("n_sets").isNotNull())
    )
