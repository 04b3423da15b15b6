"""Feature-table queries agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from coinfold import api
from coinfold.plans.features import FEATURE_QUERIES_SQL

from compare import assert_same, duck, duck_rows, spark_rows

NAMES = sorted(FEATURE_QUERIES_SQL)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_feature_queries_match_reference_sql(spark, sf001, con, name):
    df = getattr(api, name)(spark, sf001)
    cols = df.columns
    assert_same(spark_rows(df, cols), duck_rows(con, FEATURE_QUERIES_SQL[name], cols), rel=1e-6)
