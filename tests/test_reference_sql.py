"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest
from compare import assert_same
from jobs import job

from loomstar.plans import reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(name)(spark, data_dir), data_dir, reference_sql(name))
