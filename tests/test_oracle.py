"""Every query with reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from folioflow.plans import jobs
from folioflow.plans.oracle import oracle_queries
from tests.conftest import data_root, duck_for
from tests.helpers import bag

QUERIES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def ducks():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, ducks, folder, name):
    path = f"{data_root()}/{folder}"
    con = ducks.setdefault(folder, duck_for(path))
    df = getattr(jobs, name)(spark, path)
    rel = con.sql(oracle_queries()[name])
    assert list(rel.columns) == df.columns
    assert bag(df.collect()) == bag(rel.fetchall())
