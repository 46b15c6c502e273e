"""Data-quality checks against their reference SQL, plus a pandas check of completeness."""

from __future__ import annotations

import pandas as pd
import pytest

from cdmlake import runs
from cdmlake.quality.reference_sql import QUALITY_SQL, SOURCE_TABLES
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_check_matches_reference_sql(spark, folder, name):
    from tests.conftest import duck
    src = data_dir(folder)
    assert_same_rows(getattr(runs, name)(spark, src), duck(src), QUALITY_SQL[name])


def test_column_completeness_matches_pandas(spark):
    src = data_dir("odd")
    got = {(r.table_name, r.column_name): r for r in runs.column_completeness(spark, src).collect()}
    n_cols = 0
    for t in SOURCE_TABLES:
        pdf = pd.read_parquet(f"{src}/{t}.parquet")
        for c in pdf.columns:
            n_cols += 1
            r = got[(t, c)]
            nulls = int(pdf[c].isna().sum())
            assert (r.rows, r.null_count) == (len(pdf), nulls)
            assert r.null_fraction == pytest.approx(nulls / len(pdf))
            if pdf[c].dtype == object and pdf[c].dropna().map(lambda v: isinstance(v, str)).all():
                blank = int(pdf[c].dropna().str.fullmatch(r"[ \t\r\n]*").sum())
                assert r.blank_count == blank, (t, c)
            else:
                assert r.blank_count is None, (t, c)
    assert len(got) == n_cols
