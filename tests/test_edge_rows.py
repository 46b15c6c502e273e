"""Small made-up rows for edge cases the generated tables may not contain."""

from __future__ import annotations

import datetime as dt

from cdmlake.analytics import visits
from cdmlake.quality import profiles

D = dt.date(2021, 5, 1)


def test_visit_counts_once_in_each_state_of_its_site(spark):
    # Made-up sites: site 1 sits at two locations in different states; site 2
    # has no location; site 3 is unknown; '  ' and 'Es' are distinct states.
    visit_rows = [(10, 100, 1, D, D, 1, 1), (11, 101, 1, D, D, 1, 2), (12, 102, 1, D, D, 1, 3),
                  (13, 100, 1, D, D, 1, None), (14, 103, 1, D, D, 1, 4)]
    v = spark.createDataFrame(visit_rows, "visit_occurrence_id int, person_id int, visit_concept_id int, "
                                          "visit_start_date date, visit_end_date date, "
                                          "visit_type_concept_id int, care_site_id int")
    sites = spark.createDataFrame([(1, 7), (1, 8), (2, None), (4, 9)], "care_site_id int, location_id int")
    locs = spark.createDataFrame([(7, "Es"), (8, "  "), (9, None)], "location_id int, state string")
    got = {r.state: (r.visits, r.persons, r.care_sites) for r in visits.visits_by_state(v, sites, locs).collect()}
    assert got == {"Es": (1, 1, 1), "  ": (1, 1, 1), None: (4, 4, 3)}


def test_late_rows_start_after_ninety_full_days(spark):
    # Made-up extract times around the 90-day boundary of one event date.
    start = dt.datetime(2021, 5, 1)
    rows = [(D, start + dt.timedelta(days=90)), (D, start + dt.timedelta(days=90, microseconds=1)),
            (None, start + dt.timedelta(days=400)), (D, start + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "measurement_date date, extracted_at timestamp_ntz")
    out = {r.extract_month: r for r in profiles.late_arriving_rows({"tb_measurement": (df, "measurement_date")})
           .collect()}
    july = out[dt.date(2021, 7, 1)]
    assert (july.rows, july.late_rows, july.max_delay_days) == (2, 1, 90)
    assert out[dt.date(2022, 6, 1)].late_rows == 0 and out[dt.date(2022, 6, 1)].max_delay_days is None
    assert out[dt.date(2021, 5, 1)].late_rows == 0
