"""Status values for audit checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
WARN = "WARN"  # Needs review, but does not affect the overall result.
FAIL = "FAIL"
SKIPPED = "SKIPPED"  # A value required by the check is unknown.
ERROR = "ERROR"  # A table could not be read.


def check_status(violated: Column, severity: Column | str = FAIL) -> Column:
    """Return ``severity`` if ``violated`` is true, PASS if it is false and SKIPPED if it is null."""
    return F.when(violated, severity).when(~violated, PASS).otherwise(SKIPPED)
