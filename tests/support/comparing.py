"""Helpers for comparing DataFrames with expected rows or SQL results and for inspecting query execution."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df: DataFrame, *expected_rows: tuple) -> None:
    """Assert that the rows match exactly, ignoring order. Pass expected timestamps as epoch seconds."""
    timestamp_casts = {
        name: df[name].cast("long") for name, dtype in df.dtypes if dtype == "timestamp"
    }
    actual = collect_row_multiset(df.withColumns(timestamp_casts))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)}, missing {list(expected - actual)}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each ``key`` value to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} repeats"
    return result


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute ``df`` and return the description and metrics of each node in the executed plan."""
    df.collect()

    def walk_plan(node) -> Iterator[tuple[str, dict[str, int]]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk_plan(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
            return
        metric_names = filter(None, node.metrics().keys().mkString(",").split(","))
        yield node.simpleString(100), {
            name: node.metrics().apply(name).value() for name in metric_names
        }
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan nodes whose description starts with ``node_prefix``."""
    return sum(
        metrics[metric]
        for description, metrics in collect_plan_metrics(df)
        if description.startswith(node_prefix)
    )


@contextmanager
def recording_plans(frame_type: type) -> Iterator[list[str]]:
    """Yield a list that records the physical plan of every DataFrame collected in the block."""
    plans, original_collect = [], frame_type.collect

    def record_and_collect(df: DataFrame) -> list:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    with patch.object(frame_type, "collect", record_and_collect):
        yield plans


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def counting_shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffled row count, including write jobs."""
    with _capture_stage_metric(spark, "shuffleWriteRecords") as shuffle_counts:
        yield shuffle_counts


@contextmanager
def counting_read_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage read from files."""
    with _capture_stage_metric(spark, "inputRecords") as read_counts:
        yield read_counts


@contextmanager
def _capture_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    counts, sc = [], spark.sparkContext
    with counting_jobs(spark) as job_ids:
        yield counts
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    attempts = []
    for stage_id in stage_ids:
        # Long sessions evict skipped stages first. Those add nothing, but every completed stage must be present.
        with suppress(Py4JJavaError):
            attempts.append(status_store.lastStageAttempt(stage_id))
    n_completed = sum(attempt.status().name() == "COMPLETE" for attempt in attempts)
    assert n_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    counts += (getattr(attempt, metric)() for attempt in attempts)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema (including column order) and rows match the SQL result, with a tolerance for floats."""
    actual = _normalize_and_sort(df.toArrow())
    expected = _normalize_and_sort(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = [
                None if value is None else pytest.approx(value, rel=1e-12)
                for value in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    normalized_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_keys = [
        (name, "ascending")
        for name, dtype in normalized_fields
        if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(normalized_fields)).sort_by(sort_keys)
