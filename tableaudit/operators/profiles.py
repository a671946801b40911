"""Exact column profiling for large tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tableaudit.functions.bitmaps import word_base, bitmap_word_agg
from tableaudit.sources.frames import create_literal_df, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, and the min/max value or length, per integer or string column.

    To keep the shuffle small, values carry only a column index and duplicates are combined map-side.
    """
    column_labels, partial_profiles = [], []
    for data_type, profile_func in (
        (IntegralType, _profile_integers),
        (StringType, _profile_strings),
    ):
        unpivoted_dfs = []
        for table, df in tables.items():
            if column_names := [
                field.name
                for field in df.schema
                if isinstance(field.dataType, data_type)
            ]:
                unpivoted = df.select(
                    F.posexplode(F.array(*column_names)).alias("column", "value")
                )
                unpivoted_dfs.append(
                    unpivoted.withColumn("column", F.col("column") + len(column_labels))
                )
                column_labels += [
                    (index, table, name)
                    for index, name in enumerate(column_names, len(column_labels))
                ]
        if unpivoted_dfs:
            partial_profiles.append(profile_func(union_all(unpivoted_dfs)))

    by_column = union_all(partial_profiles).groupBy("column")
    profiles = by_column.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("lowest").isNull(), F.col("n_rows"))).alias("n_nulls"),
        F.sum("n_distinct").alias("n_distinct"),
        F.min("lowest").cast("long").alias("min_value"),
        F.max("highest").cast("long").alias("max_value"),
    )
    labels_df = create_literal_df(
        profiles.sparkSession,
        column_labels,
        "column int, table_name string, column_name string",
    )
    return (
        labels_df.join(profiles, "column", "left")
        .drop("column")
        .fillna(0, ["n_rows", "n_nulls", "n_distinct"])
    )


def _profile_integers(cells: DataFrame) -> DataFrame:
    """Profile integers using bitmap words for distinct counts, since ids and timestamps are densely clustered."""
    value = F.col("value").cast("long")
    word_stats = cells.groupBy("column", word_base(value).alias("base")).agg(
        F.count("*").alias("n_rows"),
        F.bit_count(bitmap_word_agg(value)).alias("n_distinct"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    return word_stats.drop("base")


def _profile_strings(cells: DataFrame) -> DataFrame:
    value_stats = cells.groupBy("column", "value").agg(
        F.count("*").alias("n_rows"),
        F.col("value").isNotNull().cast("int").alias("n_distinct"),
        F.length("value").alias("lowest"),
        F.length("value").alias("highest"),
    )
    return value_stats.drop("value")
