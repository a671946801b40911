"""Errors raised when reading or copying a source."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class SourceError(RuntimeError):
    """A table or its database could not be accessed. The message contains no credentials."""


class IncompleteCopyError(RuntimeError):
    """A copy failed row reconciliation against its source and was not published."""


READ_ERRORS = (SourceError, PySparkException, Py4JJavaError)


def get_error_summary(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace that Spark appends."""
    message = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(message).strip().partition("\n")[0]
