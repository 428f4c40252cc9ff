import duckdb
import pyarrow as pa
import pytest

from halfstar.llm import jobs, jobs_sql
from tests.support import assert_same_rows, get_sample_dir

JOBS_WITH_SQL = (
    "near_duplicate_classes",
    "similar_document_classes",
    "url_verdicts",
    "benchmark_overlap",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(jobs_sql, name.upper())))
    assert_same_rows(getattr(jobs, name)(spark, data_dir).toArrow(), expected)
