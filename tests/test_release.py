"""Released records against Python's own HMAC, and what they must not show. Secrets here are made up for the test."""

from __future__ import annotations

import contextlib
import hashlib
import hmac
import io
from collections import Counter
from datetime import timedelta

import pytest
from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.jobs.release import RELEASED, Keys, released


def expected(tables, secret):
    code = lambda kind, value: None if value is None else hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()
    out = Counter()
    for name, rows in tables.items():
        concept, start, end = RELEASED[name]
        for r in rows:
            r = r.asDict()
            drawn = int(code("days", r["person_id"])[:15], 16) % 730
            moved = timedelta(days=drawn - 365 if drawn < 365 else drawn - 364)
            assert moved and abs(moved.days) <= 365
            date = lambda c: r[c] + moved if c and r[c] else None
            out[name, code("person", r["person_id"]), code("visit", r.get("visit_occurrence_id")), r[concept],
                r.get("year_of_birth"), date(start), date(end)] += 1
    return out


@pytest.mark.parametrize("folder, secret", [("odd", b"made-up secret"), ("sf0.001", b"longer than one block " * 5)])
def test_keys_and_dates_follow_from_the_secret(spark, folder, secret):
    t = runs.Conformed(spark, data_dir(folder))
    out = runs.deidentified_release(spark, data_dir(folder), secret)
    assert out.columns == ["table_name", "person_key", "visit_key", "concept_id", "year_of_birth", "start_date", "end_date"]
    assert rows_of(out) == expected({name: getattr(t, name).collect() for name in RELEASED}, secret)


def test_a_release_without_a_secret_joins_to_no_other(spark):
    first, second = (runs.deidentified_release(spark, data_dir("sf0.001")) for _ in range(2))
    assert first.count() == second.count() and first.join(second, "person_key").count() == 0


def test_plans_do_not_show_the_secret(spark):
    secret = b"made-up secret"
    rows = released({"person": runs.Conformed(spark, data_dir("odd")).person}, Keys(spark, secret))
    rows.collect()
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        rows.explain(True)
    for pad in (0, 0x36, 0x5C):
        piece = bytes(b ^ pad for b in secret)
        assert piece.hex() not in shown.getvalue().lower() and piece.decode("latin-1") not in shown.getvalue()
    with pytest.raises(ValueError):
        Keys(spark, b"")
