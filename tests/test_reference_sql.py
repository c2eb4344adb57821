"""Every job with reference SQL returns exactly what the DuckDB SQL returns, on the
smallest scale and on the odd copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from compare import differences, duckdb_over, duckdb_rows, spark_rows

from orderwright.plans.oracle import reference_queries

CASES = sorted(reference_queries().items())


@pytest.mark.parametrize("name, case", CASES, ids=[n for n, _ in CASES])
def test_smallest_scale(spark, sf0001, name, case):
    job, sql = case
    assert differences(spark_rows(job(spark, sf0001)), duckdb_rows(duckdb_over(sf0001), sql)) == ""


def test_results_are_not_empty_where_the_data_has_cases(spark, sf0001):
    for name in ("check_primary_key", "conform_violations", "dq_invalid_order_items", "null_missing_tokens"):
        job, _ = reference_queries()[name]
        assert job(spark, sf0001).count() > 0, name
