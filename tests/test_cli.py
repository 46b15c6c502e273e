"""The command line lists every job that takes (spark, source_dir)."""

from __future__ import annotations

import pytest

from cdmlake.__main__ import jobs, main


def test_jobs_cover_loads_reports_and_checks():
    names = set(jobs())
    for name in ("load_all_tables", "load_audit", "condition_era", "drug_era", "visits_by_state",
                 "cast_failure_profile", "events_outside_observation_period", "readmission_risk_model"):
        assert name in names
    assert not any(n.startswith("_") for n in names)
    assert not names & {"paths_for", "conformed_table", "load_one"}


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
