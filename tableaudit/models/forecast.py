"""Daily forecast of new sets from their recent trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import epoch_to_date
from tableaudit.functions.scalars import explode_literals
from tableaudit.functions.status import WARN, check_status
from tableaudit.operators.activity import fill_calendar
from tableaudit.operators.filters import filter_period
from tableaudit.operators.integrity import route_by_type
from tableaudit.periods import Period, month_start
from tableaudit.spec import Side

# A day is an outlier when its absolute error exceeds this multiple of the training RMSE, plus half a set.
WARN_ERROR_MULTIPLIER = 3
TRAINING_MONTHS = 3


def get_forecast_input_period(
    target: Period, training_months: int = TRAINING_MONTHS
) -> Period:
    """Return the period that a forecast of ``target`` reads: the training window plus ``target`` itself."""
    return Period(
        month_start(target.first_day, -training_months),
        target.last_day,
        target.time_zone,
    )


def forecast_intake(
    sets: DataFrame, side: Side, target: Period, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Return actual and predicted counts of new sets per route and day of ``target``, with WARN for outliers.

    Each route is fitted by least squares on the months before ``target``, with one intercept per weekday and a
    shared linear trend. Subtracting the weekday means leaves a univariate regression, so the exact fit
    needs only window aggregates over roughly a hundred days per route.
    """
    input_period = get_forecast_input_period(target, training_months)
    routed = route_by_type(filter_period(sets, "first_seen", input_period), side)
    by_day = routed.groupBy(
        "route", epoch_to_date("first_seen", input_period.time_zone).alias("day")
    )
    counts = by_day.agg(F.count("*").alias("actual"))
    calendar = input_period.days(sets.sparkSession).select(
        explode_literals(side.payloads).alias("route"), "day"
    )

    in_training = F.col("day") < target.first_day
    route_window = Window.partitionBy("route")
    weekday_window = Window.partitionBy("route", F.weekday("day"))
    day_number = F.datediff("day", F.lit(input_period.first_day))
    actual = F.col("actual")
    day_offset = F.col("offset")
    weekday_mean = F.col("level")
    residual = F.col("actual") - F.col("predicted")
    slope = F.regr_slope(actual - weekday_mean, F.when(in_training, day_offset)).over(
        route_window
    )
    status = check_status(
        F.abs(residual) > WARN_ERROR_MULTIPLIER * F.col("rmse") + 0.5, WARN
    )
    return (
        fill_calendar(calendar, counts)
        .withColumn("level", F.avg(F.when(in_training, actual)).over(weekday_window))
        .withColumn(
            "offset",
            day_number - F.avg(F.when(in_training, day_number)).over(weekday_window),
        )
        .withColumn("predicted", weekday_mean + slope * day_offset)
        .withColumn(
            "rmse",
            F.sqrt(F.avg(F.when(in_training, residual * residual)).over(route_window)),
        )
        .filter(~in_training)
        .select("route", "day", "actual", "predicted", "rmse", status.alias("status"))
    )
