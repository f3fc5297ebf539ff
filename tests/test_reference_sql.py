"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""
import pytest

from compare import assert_same_rows, duck_rows
from flowlab.plans import reference_sql
from jobs import job


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    rows = job(name)(spark, data_dir).collect()
    _, expected = duck_rows(data_dir, reference_sql.reference_sql(name))
    assert_same_rows(rows, expected)
