"""Analytics reports against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cdmlake import runs
from cdmlake.analytics.reference_sql import ANALYTICS_SQL
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_report_matches_reference_sql(spark, folder, name):
    src = data_dir(folder)
    assert_same_rows(getattr(runs, name)(spark, src), duck(src), ANALYTICS_SQL[name])
