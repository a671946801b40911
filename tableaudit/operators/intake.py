"""Classify submitted zone names as new, known or invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.names import normalize_name, is_valid_name

NEW, KNOWN, INVALID = "NEW", "KNOWN", "INVALID"
# Monitoring reason code for zones added from a submitted list.
SUBMITTED = 1


def classify_zone_names(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per normalized name with its line count, ``status`` and, if KNOWN, lowest matching zone id."""
    submitted = lines.groupBy(normalize_name("line").alias("name")).agg(
        F.count("*").alias("n_lines")
    )
    monitored = zones.groupBy(normalize_name("name").alias("name")).agg(
        F.min("id").alias("zone_id")
    )
    is_valid = is_valid_name(F.col("name"))
    status = (
        F.when(F.col("zone_id").isNotNull(), KNOWN)
        .when(is_valid, NEW)
        .otherwise(INVALID)
    )
    joined = submitted.join(monitored.filter(is_valid), "name", "left")
    return joined.select("name", "n_lines", status.alias("status"), "zone_id")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return each file's distinct raw lines that do not normalize to a valid name, with occurrence counts."""
    invalid_lines = lines.filter(~is_valid_name(normalize_name("line")))
    return invalid_lines.groupBy("file_name", "line").agg(F.count("*").alias("n_lines"))
