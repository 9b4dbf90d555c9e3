"""Every job that has an SQL statement of its result is compared with it in DuckDB, on the regular tables
and on the odd tables (NULLs, repeated rows and repeated keys)."""

import pytest

from quarry.plans import bookstore, functions, listing_etl, listing_files, listing_history, listings, matrices, passengers, transactions
from tests.compare import compare

MODULES = [listings, bookstore, transactions, passengers, matrices, listing_etl, functions, listing_files, listing_history]
JOBS = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in sorted(dir(m))
    if name.endswith("_SQL") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, module, job, tables):
    tables_dir = request.getfixturevalue(tables)
    df = getattr(module, job)(spark, tables_dir)
    problems = compare(df, getattr(module, job.upper() + "_SQL"), tables_dir)
    assert not problems, problems
