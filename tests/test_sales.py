import pytest

from oracle import assert_same_rows
from tessera.plans import sales
from tessera.plans.sql import statement

SALES_JOBS = [
    "invoice_total_mismatch", "reject_invoice_lines", "region_as_of_lookup", "bought_together", "sales_cube",
    "sales_by_region_and_year", "sales_by_puzzle_version", "load_sales_fact",
]


@pytest.mark.parametrize("name", SALES_JOBS)
def test_sales_jobs_match_sql(spark, sf001, name):
    job = getattr(sales, f"run_{name}")
    assert_same_rows(job(spark, sf001), statement(name), sf001)


@pytest.mark.parametrize("name", SALES_JOBS[:5])
def test_sales_jobs_match_sql_on_odd_rows(spark, odd, name):
    job = getattr(sales, f"run_{name}")
    assert_same_rows(job(spark, odd), statement(name), odd)
