from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import DOCUMENT_SCHEMA, make_document


@pytest.fixture(scope="session")
def documents(frame: Callable) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return lambda rows: frame(DOCUMENT_SCHEMA, [make_document(*row) for row in rows])
