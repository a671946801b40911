"""Named jobs that compute estimates using sketches, sampling or machine learning."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.models import clusters, expiry
from tableaudit.models.causes import explain_failure_causes
from tableaudit.models.forecast import forecast_intake, get_forecast_input_period
from tableaudit.operators import coverage
from tableaudit.operators.checks import LINK_INTEGRITY, PAYLOAD_INTEGRITY
from tableaudit.operators.distributions import find_heavy_hitters
from tableaudit.operators.filters import filter_period
from tableaudit.operators.integrity import (
    mark_linked,
    mark_missing_payload,
    route_by_type,
)
from tableaudit.operators.sampling import stratified_sample
from tableaudit.periods import Period, to_local_date
from tableaudit.plans.defaults import AUDIT_TIME, HISTORY_PERIOD, SEED
from tableaudit.plans.integrity.jobs import flag_sets_missing_payload
from tableaudit.sources.frames import tag_with_table_name, union_all
from tableaudit.sources.stores import publish
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.sources.workspace import new_scratch_path, materialize
from tableaudit.spec import Side

log = logging.getLogger(__name__)


def approx_polled_zones(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Estimate distinct zones polled per day and over rolling 7- and 30-day windows, to detect coverage drops."""
    tables = load_tables(spark, data_dir)
    return coverage.estimate_polled_zones(
        union_all(map(tables.open, tables.by_source(tables.spec.stats))), period
    )


def approx_sighting_gap_quantiles(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Estimate monthly quantiles of the time between a set's consecutive sightings, as a freshness metric."""
    gaps = load_tables(spark, data_dir).per_share(
        lambda share: coverage.compute_sighting_gaps(share.links)
    )
    return coverage.estimate_gap_quantiles(gaps, time_zone=time_zone)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: zones and sets that account for at least the fraction ``share`` of a source's rows."""
    tables = load_tables(spark, data_dir)
    spec = tables.spec
    key_columns = {
        **dict.fromkeys(tables.by_source(spec.set_tables + spec.stats), "zone_id"),
        spec.link: "set_id",
    }
    return union_all(
        tag_with_table_name(find_heavy_hitters(tables.open(source), key, share), source)
        for source, key in key_columns.items()
    )


def sampled_failure_rate(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    one_in: int = 10,
    at_least: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the missing-payload rate from a random sample stratified by set table and route.

    The sampled ids are written to ``out_dir`` with a missing-payload flag. Payload rows of unsampled sets are
    filtered out at read time.
    """
    tables = load_tables(spark, data_dir)

    def sample_and_check(side: Side) -> DataFrame:
        routed_sets = route_by_type(
            tables[side.sets].select("id", "rr_type"), tables.spec.live
        ).dropna()
        sampled_sets = stratified_sample(
            routed_sets.withColumnRenamed("route", "stratum"),
            ["stratum"],
            seed,
            one_in,
            at_least,
        )
        sampled_sets = materialize(sampled_sets, "drawn-sets")
        payload = tables.set_ids(sampled_sets.select("id")).narrow(
            tables.stacked(side.payloads), "set_id"
        )
        return mark_missing_payload(sampled_sets, payload, side).withColumnRenamed(
            "stratum", "route"
        )

    sample = publish(
        tables.per_side(sample_and_check),
        out_dir or new_scratch_path(spark, "integrity-sample"),
    )
    return sample.groupBy("table_name", "route").agg(
        F.max("group_size").alias("n_sets"),
        F.count("*").alias("n_sampled"),
        F.count_if("missing").alias("n_missing"),
        (F.count_if("missing") / F.count("*")).alias("est_rate"),
    )


def daily_intake_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Forecast the audit month's daily new set counts from the previous three months, and flag outlier days."""
    month = Period.month(to_local_date(as_of, time_zone), time_zone)
    tables = load_tables(spark, data_dir).around(get_forecast_input_period(month))
    return forecast_intake(tables.sets, tables.spec.live, month)


def early_expiry_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(date(2019, 3, 1), date(2019, 6, 30)),
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model on sets from before ``period`` to predict early archival, and score sets first seen during it.

    Scores are written to ``out_dir/predictions``, and model and baseline error metrics to ``out_dir/errors``.
    """
    tables = load_tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "early-expiry")
    labelled_sets = expiry.label_early_expiry(tables.sets, tables.spec.archive.sets)
    model = expiry.fit_expiry_model(labelled_sets, before=period.start)
    scored_sets = model.predict(filter_period(labelled_sets, "first_seen", period))
    scores = scored_sets.select("table_name", "id", "label", "probability", "baseline")
    predictions = publish(scores, f"{out_dir}/predictions")
    errors = publish(expiry.compute_prediction_errors(predictions), f"{out_dir}/errors")
    log.info("early expiry model: %s", errors.first().asDict())
    return predictions.drop("baseline")


def zone_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster zones by record type distribution so that expectations can be set per cluster.

    Each cluster's size and centroid are written to ``out_dir``.
    """
    tables = load_tables(spark, data_dir)
    record_types = sorted(tables.spec.live.routes)
    assignments = clusters.assign_clusters(
        materialize(
            clusters.compute_type_distributions(tables.sets, record_types), "type-mixes"
        ),
        k,
        seed,
    )
    profiles = clusters.compute_cluster_profiles(assignments, len(record_types))
    return clusters.add_centroid_distances(
        assignments,
        publish(profiles, out_dir or new_scratch_path(spark, "zone-clusters")),
    )


def integrity_failure_causes(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Find the combinations of side, record type, zone and time that account for missing payloads and links."""

    def flag_linked_archive_sets(share: Tables) -> DataFrame:
        return mark_linked(
            share.stacked([share.spec.archive.sets]), share.links_of(share.spec.archive)
        )

    tables = load_tables(spark, data_dir)
    archived_sets = tables.per_share(flag_linked_archive_sets)
    results_by_check = {
        PAYLOAD_INTEGRITY: flag_sets_missing_payload(tables).withColumnRenamed(
            "missing", "failed"
        ),
        LINK_INTEGRITY: archived_sets.withColumn("failed", ~F.col("linked")).drop(
            "linked"
        ),
    }
    results = union_all(
        df.withColumn("check_name", F.lit(check_name))
        for check_name, df in results_by_check.items()
    )
    causes = explain_failure_causes(results, time_zone)
    zone_names = tables.zones.select(
        F.col("id").alias("zone_id"), F.col("name").alias("zone_name")
    )
    return causes.join(zone_names, "zone_id", "left").select(
        *causes.columns, "zone_name"
    )
