"""Declared schemas. Nothing is inferred from files, so a reader never depends on which file it meets."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()


def table_schema(required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """A flat schema in which only the ``required`` columns may not be null."""
    return StructType(
        [
            StructField(name, kind, name not in required)
            for name, kind in columns.items()
        ]
    )


SETS_SCHEMA = table_schema(
    ("id",), id=LONG, zone_id=LONG, rr_type=INT, first_seen=LONG, last_seen=LONG
)
CHILD_ROWS_SCHEMA = table_schema(id=LONG, set_id=LONG, rdata=TEXT)
LINKS_SCHEMA = table_schema(("id",), id=LONG, seen=LONG, set_id=LONG, exp_set_id=LONG)
STATS_SCHEMA = table_schema(
    id=LONG, crawl_id=LONG, zone_id=LONG, seen=LONG, reading=INT
)
ZONES_SCHEMA = table_schema(
    ("id",), id=LONG, name=TEXT, parent_id=LONG, contact_token=TEXT
)
RUN_LOG = table_schema(("id",), id=LONG, started=LONG, ended=LONG)
SUBMITTED_LINES = table_schema(("file_name", "line"), file_name=TEXT, line=TEXT)
INTAKE = table_schema(("name", "mon_reason"), name=TEXT, mon_reason=INT)

COUNT_LEDGER = table_schema(
    ("id", "run_id", "table_name", "ts", "n_rows"),
    id=LONG,
    run_id=LONG,
    table_name=TEXT,
    ts=LONG,
    n_rows=LONG,
)
FINDINGS = table_schema(
    ("run_id", "check_name", "status"),
    run_id=LONG,
    check_name=TEXT,
    table_name=TEXT,
    status=TEXT,
    observed=LONG,
    reason=TEXT,
)
INTEGRITY_VIOLATIONS = table_schema(
    ("run_id", "table_name", "id", "fault"),
    run_id=LONG,
    table_name=TEXT,
    id=LONG,
    fault=TEXT,
)
