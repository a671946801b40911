"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1). The result is deterministic, so it is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def total(array_col: Column | str) -> Column:
    """Sum an array of integers."""
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x)


def sanitize_utf8(text: Column | str) -> Column:
    """Make ``text`` safe for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_arrow_udf(
    func: Callable, return_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` to each row of ``input_cols``. Rows arrive in Arrow batches and are converted one at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return F.arrow_udf(apply, spark_type)(*input_cols)
