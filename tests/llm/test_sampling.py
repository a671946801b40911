import pytest

from tableaudit.llm.columns import uniform
from tableaudit.llm.sampling import hash_sample
from tests.support.comparing import collect_row_multiset


@pytest.mark.parametrize("distinct_values", [1, 100, 1_000])
def test_hash_sample_returns_lowest_hash_rows_despite_many_duplicates(
    spark, distinct_values
):
    df = spark.range(200_000).selectExpr(f"id % {distinct_values} AS value")
    assert collect_row_multiset(hash_sample(df, 150)) == collect_row_multiset(
        df.distinct().orderBy(uniform("value")).limit(150)
    )
