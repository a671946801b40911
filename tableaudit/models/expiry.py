"""Predict which new sets will be archived early, which is the churn that a live-only volume baseline misses.

The model is logistic, with one intercept per record type and a regularised offset per zone. Both are fitted from
grouped counts and kept as DataFrames, so the number of zones is not limited by any one machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import has_valid_lifetime
from tableaudit.operators.skew import lookup_join
from tableaudit.periods import SECONDS_PER_DAY
from tableaudit.sources.workspace import materialize

EARLY_EXPIRY_DAYS = 30
# The ridge penalty on a zone's offset: it takes eight sets or more to move a zone halfway to its observed rate.
ZONE_PENALTY = 2.0
# A zone's offset multiplies or divides the baseline odds by at most e^3.
MAX_ZONE_OFFSET = 3.0
# The most recent training sets are held out to measure how stable zone offsets are over time.
HOLDOUT_DAYS = 120


def label_early_expiry(
    sets: DataFrame, archive_table: str, days: int = EARLY_EXPIRY_DAYS
) -> DataFrame:
    """Return the sets with a valid lifetime, with ``label`` 1 if archived after less than ``days``, else 0."""
    is_short_lived = F.col("last_seen") - F.col("first_seen") < days * SECONDS_PER_DAY
    label = ((F.col("table_name") == archive_table) & is_short_lived).cast("int")
    return sets.filter(has_valid_lifetime()).withColumn("label", label)


@dataclass(frozen=True)
class ExpiryModel:
    """A fitted early-expiry model.

    Attributes:
        overall_rate: The early-expiry rate across all training sets; the fallback for unseen record types.
        type_rates: ``rr_type`` and its ``type_rate``.
        zone_shifts: ``zone_id`` and its log-odds offset, ``shift``.
    """

    overall_rate: float
    type_rates: DataFrame
    zone_shifts: DataFrame

    def predict(self, sets: DataFrame) -> DataFrame:
        """Add the ``probability`` of early expiry, and a ``baseline`` prediction from the record type alone."""
        with_baseline = _add_baseline_rate(sets, self.type_rates, self.overall_rate)
        scaled_baseline = F.col("baseline") * F.exp(F.zeroifnull("shift"))
        probability = scaled_baseline / (scaled_baseline + (1 - F.col("baseline")))
        with_offsets = lookup_join(with_baseline, self.zone_shifts, "zone_id")
        return with_offsets.select(
            *sets.columns, "baseline", probability.alias("probability")
        )


def fit_expiry_model(labelled: DataFrame, before: int) -> ExpiryModel:
    """Fit the model on the labelled sets first seen before the cutoff ``before``, in epoch seconds."""
    is_held_out = (
        F.col("first_seen") >= before - HOLDOUT_DAYS * SECONDS_PER_DAY
    ).alias("is_held_out")
    training = labelled.filter(F.col("first_seen") < before).groupBy(
        "zone_id", "rr_type", is_held_out
    )
    counts = materialize(
        training.agg(F.count("*").alias("n"), F.sum("label").alias("n_early")),
        "expiry-cells",
    )

    rate = F.sum("n_early") / F.sum("n")
    overall_rate = counts.agg(F.coalesce(rate, F.lit(0.5))).first()[0]
    type_rates = counts.groupBy("rr_type").agg(rate.alias("type_rate"))
    return ExpiryModel(
        overall_rate,
        type_rates,
        _fit_zone_offsets(_add_baseline_rate(counts, type_rates, overall_rate)),
    )


def _add_baseline_rate(
    df: DataFrame, type_rates: DataFrame, overall_rate: float
) -> DataFrame:
    with_rates = lookup_join(df, type_rates, "rr_type")
    return with_rates.withColumn(
        "baseline", F.coalesce("type_rate", F.lit(overall_rate))
    ).drop("type_rate")


def _fit_zone_offsets(counts: DataFrame) -> DataFrame:
    """Fit zone offsets with one penalised Newton step, scaled by how well such steps predict the holdout sets."""
    expected = F.col("n") * F.col("baseline")
    terms = {
        "excess": F.col("n_early") - expected,
        "variance": expected * (1 - F.col("baseline")),
    }
    sums = (
        F.sum(F.when(in_split, term).otherwise(0.0)).alias(f"{split}_{name}")
        for split, in_split in (
            ("old", ~F.col("is_held_out")),
            ("new", F.col("is_held_out")),
        )
        for name, term in terms.items()
    )
    zone_stats = materialize(
        counts.dropna(subset="zone_id").groupBy("zone_id").agg(*sums), "expiry-zones"
    )

    train_offset = _newton_step(F.col("old_excess"), F.col("old_variance"))
    slope = F.try_divide(
        F.sum(train_offset * F.col("new_excess")),
        F.sum(train_offset * train_offset * F.col("new_variance")),
    )
    shrinkage_factor = zone_stats.agg(_clip(F.zeroifnull(slope), 0.0, 1.0)).first()[0]
    offset = _newton_step(
        F.col("old_excess") + F.col("new_excess"),
        F.col("old_variance") + F.col("new_variance"),
    )
    return zone_stats.select("zone_id", (shrinkage_factor * offset).alias("shift"))


def _newton_step(residual: Column, variance: Column) -> Column:
    return _clip(
        residual / (variance + ZONE_PENALTY), -MAX_ZONE_OFFSET, MAX_ZONE_OFFSET
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.lit(lower), F.least(F.lit(upper), value))


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of scored sets and the mean squared errors of the model and the baseline."""
    prediction_cols = {"model_error": "probability", "baseline_error": "baseline"}
    return predictions.agg(
        F.count("*").alias("n_scored"),
        *(
            F.avg((F.col(column) - F.col("label")) ** 2).alias(name)
            for name, column in prediction_cols.items()
        ),
    )
