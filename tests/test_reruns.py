"""Test that queries that persist output write to the given path or database and are idempotent."""

import pytest

from tallyplane.cli import QUERIES
from tallyplane.workspace import create_temp_database
from tests.helpers import assert_same_rows


def get_queries_with_parameter(parameter):
    return [
        query for query in QUERIES.values() if parameter in (query.__kwdefaults__ or {})
    ]


@pytest.mark.parametrize("query", get_queries_with_parameter("path"))
def test_rerun_with_same_path_is_idempotent(spark, odd_dir, tmp_path, query):
    first_result = query(spark, odd_dir, path=f"{tmp_path}/out").collect()
    assert any((tmp_path / "out").iterdir())
    assert_same_rows(query(spark, odd_dir, path=f"{tmp_path}/out"), first_result)


@pytest.mark.parametrize("query", get_queries_with_parameter("database"))
def test_rerun_with_same_database_is_idempotent(spark, odd_dir, query):
    database = create_temp_database(spark)
    first_result = query(spark, odd_dir, database=database).collect()
    assert (
        not spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").isEmpty()
    )
    assert_same_rows(query(spark, odd_dir, database=database), first_result)
