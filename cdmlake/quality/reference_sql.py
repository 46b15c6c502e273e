"""Reference SQL (DuckDB dialect) for the data-quality checks.

Raw-source profiles read the source views (``tb_person`` ...); integrity
checks read the conformed tables of :mod:`cdmlake.jobs.conformed_sql`. Tests
compare each check with its constant.
"""

from __future__ import annotations

from cdmlake.jobs.conformed_sql import build_sql, int_text

# Every int output column fed by a bigint or text source, in load order:
# (target table, source table, output column, source column, source kind).
CONVERTED_INT_COLUMNS = [
    ("location", "tb_location", "location_id", "location_id", "bigint"),
    ("care_site", "tb_care_site", "care_site_id", "care_site_id", "text"),
    ("care_site", "tb_care_site", "location_id", "location_id", "text"),
    ("person", "tb_person", "person_id", "person_id", "bigint"),
    ("person", "tb_person", "gender_concept_id", "gender_concept_id", "text"),
    ("person", "tb_person", "year_of_birth", "year_of_birth", "bigint"),
    ("person", "tb_person", "month_of_birth", "month_of_birth", "bigint"),
    ("person", "tb_person", "day_of_birth", "day_of_birth", "bigint"),
    ("person", "tb_person", "race_concept_id", "race_concept_id", "text"),
    ("person", "tb_person", "ethnicity_concept_id", "ethnicity_concept_id", "text"),
    ("observation_period", "tb_observation_period", "observation_period_id", "observation_period_id", "bigint"),
    ("observation_period", "tb_observation_period", "person_id", "person_id", "bigint"),
    ("observation_period", "tb_observation_period", "period_type_concept_id", "period_type_concept_id", "text"),
    ("visit_occurrence", "tb_visit_occurrence", "visit_occurrence_id", "visit_occurrence_id", "bigint"),
    ("visit_occurrence", "tb_visit_occurrence", "person_id", "person_id", "bigint"),
    ("visit_occurrence", "tb_visit_occurrence", "visit_concept_id", "visit_concept_id", "bigint"),
    ("visit_occurrence", "tb_visit_occurrence", "visit_type_concept_id", "visit_type_concept_id", "bigint"),
    ("visit_occurrence", "tb_visit_occurrence", "care_site_id", "care_site_id", "text"),
    ("condition_occurrence", "tb_condition_occurrence", "condition_occurrence_id", "condition_occurrence_id", "bigint"),
    ("condition_occurrence", "tb_condition_occurrence", "person_id", "person_id", "bigint"),
    ("condition_occurrence", "tb_condition_occurrence", "visit_occurrence_id", "visit_occurrence_id", "bigint"),
    ("drug_exposure", "tb_drug_exposure", "drug_exposure_id", "drug_exposure_id", "bigint"),
    ("drug_exposure", "tb_drug_exposure", "person_id", "person_id", "bigint"),
    ("drug_exposure", "tb_drug_exposure", "drug_concept_id", "drug_concept_id", "bigint"),
    ("drug_exposure", "tb_drug_exposure", "drug_type_concept_id", "drug_type_concept_id", "text"),
    ("drug_exposure", "tb_drug_exposure", "visit_occurrence_id", "visit_occurrence_id", "bigint"),
    ("measurement", "tb_measurement", "measurement_id", "measurement_id", "bigint"),
    ("measurement", "tb_measurement", "person_id", "person_id", "bigint"),
    ("measurement", "tb_measurement", "visit_occurrence_id", "visit_occurrence_id", "bigint"),
]


def _converted(col: str, kind: str) -> str:
    return f"TRY_CAST({col} AS INTEGER)" if kind == "bigint" else int_text(col)


CAST_FAILURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{out}' AS column_name, count({src}) AS source_non_null, "
    f"count(*) FILTER (WHERE {src} IS NOT NULL AND {_converted(src, kind)} IS NULL) AS failed FROM {s}"
    for t, s, out, src, kind in CONVERTED_INT_COLUMNS)

# Width-limited text columns: (target table, source table, column, width).
CUT_COLUMNS = [
    ("drug_exposure", "tb_drug_exposure", "drug_source_value", 50),
    ("care_site", "tb_care_site", "care_site_name", 255),
    ("care_site", "tb_care_site", "care_site_source_value", 50),
    ("care_site", "tb_care_site", "place_of_service_source_value", 50),
    ("location", "tb_location", "city", 50),
    ("location", "tb_location", "state", 2),
    ("location", "tb_location", "county", 20),
    ("location", "tb_location", "location_source_value", 50),
]

TRUNCATION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS width, count({c}) AS source_non_null, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS cut, CAST(max(length({c})) AS INTEGER) AS max_length FROM {s}"
    for t, s, c, w in CUT_COLUMNS)

SOURCE_TABLES = ["tb_location", "tb_care_site", "tb_person", "tb_observation_period", "tb_visit_occurrence",
                 "tb_condition_occurrence", "tb_drug_exposure", "tb_measurement"]

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
              (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n >= 2) AS repeated_groups
       FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in SOURCE_TABLES)

_LATE = [("tb_visit_occurrence", "visit_end_date"), ("tb_condition_occurrence", "condition_start_date"),
         ("tb_drug_exposure", "drug_exposure_start_date"), ("tb_measurement", "measurement_date")]

LATE_ARRIVING_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(date_trunc('month', extracted_at) AS DATE) AS extract_month,
              count(*) AS rows,
              count(*) FILTER (WHERE {d} IS NOT NULL AND extracted_at > CAST({d} AS TIMESTAMP) + INTERVAL 90 DAY)
                AS late_rows,
              CAST(max(CAST(extracted_at AS DATE) - {d}) AS INTEGER) AS max_delay_days
       FROM {t} GROUP BY 1, 2"""
    for t, d in _LATE)

_ALL = ("location", "care_site", "person", "observation_period", "visit_occurrence", "condition_occurrence",
        "drug_exposure", "measurement")
_IDS = {"location": "location_id", "care_site": "care_site_id", "person": "person_id",
        "observation_period": "observation_period_id", "visit_occurrence": "visit_occurrence_id",
        "condition_occurrence": "condition_occurrence_id", "drug_exposure": "drug_exposure_id",
        "measurement": "measurement_id"}

DUPLICATE_IDS_SQL = build_sql(_ALL, "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS id, count(*) AS copies,
              (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} = o.{k})) AS versions
       FROM {t} o GROUP BY {k} HAVING count(*) >= 2"""
    for t, k in _IDS.items()))

CONFLICTING_PERSON_RECORDS_SQL = build_sql(("person",), """
SELECT person_id, count(DISTINCT (person_id, gender_concept_id, year_of_birth, month_of_birth, day_of_birth,
                                  birth_datetime, race_concept_id, ethnicity_concept_id, gender_source_value,
                                  race_source_value)) AS versions,
       count(*) AS rows, count(DISTINCT gender_concept_id) AS gender_values,
       count(DISTINCT year_of_birth) AS birth_year_values,
       min(year_of_birth) AS min_year_of_birth, max(year_of_birth) AS max_year_of_birth
FROM person GROUP BY person_id HAVING versions >= 2""")

_CLINICAL = ("observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure", "measurement")

ORPHAN_PERSON_REFS_SQL = build_sql(("person",) + _CLINICAL, "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
              count(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM person)) AS orphan_rows,
              count(DISTINCT person_id) FILTER (WHERE person_id NOT IN (SELECT person_id FROM person))
                AS orphan_persons
       FROM {t}""" for t in _CLINICAL))

ORPHAN_VISIT_REFS_SQL = build_sql(
    ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement"), "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, count(visit_occurrence_id) AS with_visit,
                  count(*) FILTER (WHERE visit_occurrence_id IS NOT NULL AND NOT EXISTS (
                      SELECT 1 FROM visit_occurrence v WHERE v.visit_occurrence_id = r.visit_occurrence_id))
                    AS missing_visit,
                  count(*) FILTER (WHERE EXISTS (
                      SELECT 1 FROM visit_occurrence v WHERE v.visit_occurrence_id = r.visit_occurrence_id)
                    AND NOT EXISTS (SELECT 1 FROM visit_occurrence v
                      WHERE v.visit_occurrence_id = r.visit_occurrence_id AND v.person_id = r.person_id))
                    AS other_person
           FROM {t} r""" for t in ("condition_occurrence", "drug_exposure", "measurement")))

VISIT_UNKNOWN_CARE_SITE_SQL = build_sql(("visit_occurrence", "care_site"), """
SELECT care_site_id, count(*) AS visits, count(DISTINCT person_id) AS persons
FROM visit_occurrence
WHERE care_site_id IS NOT NULL AND care_site_id NOT IN (SELECT care_site_id FROM care_site)
GROUP BY 1""")

CARE_SITE_UNKNOWN_LOCATION_SQL = build_sql(("care_site", "location"), """
SELECT care_site_id, location_id, count(*) AS rows FROM care_site
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM location)
GROUP BY 1, 2""")

_SPANS = [("observation_period", "observation_period_start_date", "observation_period_end_date"),
          ("visit_occurrence", "visit_start_date", "visit_end_date"),
          ("drug_exposure", "drug_exposure_start_date", "drug_exposure_end_date")]

DATE_ORDER_VIOLATIONS_SQL = build_sql(tuple(t for t, _, _ in _SPANS), "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {e} < {s}) AS reversed_rows,
              CAST(max({s} - {e}) FILTER (WHERE {e} < {s}) AS INTEGER) AS max_reversal_days FROM {t}"""
    for t, s, e in _SPANS))

_EVENTS = [("visit_occurrence", "visit_start_date"), ("condition_occurrence", "condition_start_date"),
           ("drug_exposure", "drug_exposure_start_date"), ("measurement", "measurement_date")]

EVENTS_OUTSIDE_OBSERVATION_PERIOD_SQL = build_sql(
    ("observation_period",) + tuple(t for t, _ in _EVENTS), "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, count(*) AS rows,
                  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM observation_period p
                      WHERE p.person_id = e.person_id
                        AND e.{d} BETWEEN p.observation_period_start_date AND p.observation_period_end_date))
                    AS outside_rows,
                  count(*) FILTER (WHERE e.person_id NOT IN (SELECT person_id FROM observation_period))
                    AS no_period_rows
           FROM {t} e""" for t, d in _EVENTS))

EVENTS_BEFORE_BIRTH_SQL = build_sql(("person",) + tuple(t for t, _ in _EVENTS), "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS checked, count(*) FILTER (WHERE year(e.{d}) < b.y) AS before_birth
       FROM {t} e JOIN (SELECT person_id, min(year_of_birth) AS y FROM person GROUP BY 1) b USING (person_id)"""
    for t, d in _EVENTS))

BIRTH_DATE_PLAUSIBILITY_SQL = build_sql(("person",), """
SELECT check_name, (SELECT count(*) FROM person) AS checked, failing_rows FROM (
  SELECT 'month_out_of_range' AS check_name,
         count(*) FILTER (WHERE month_of_birth NOT BETWEEN 1 AND 12) AS failing_rows FROM person
  UNION ALL
  SELECT 'day_out_of_range', count(*) FILTER (WHERE day_of_birth NOT BETWEEN 1 AND 31
         OR day_of_birth > CASE WHEN month_of_birth BETWEEN 1 AND 12 THEN day(last_day(make_date(year_of_birth,
             month_of_birth, 1))) END) FROM person
  UNION ALL
  SELECT 'datetime_mismatch', count(*) FILTER (WHERE birth_datetime IS NOT NULL AND (
         year(birth_datetime) <> year_of_birth OR month(birth_datetime) <> coalesce(month_of_birth, month(birth_datetime))
         OR day(birth_datetime) <> coalesce(day_of_birth, day(birth_datetime)))) FROM person
  UNION ALL
  SELECT 'missing_month_day', count(*) FILTER (WHERE month_of_birth IS NULL OR day_of_birth IS NULL) FROM person)""")

QUALITY_SQL: dict[str, str] = {
    "cast_failure_profile": CAST_FAILURE_PROFILE_SQL,
    "truncation_profile": TRUNCATION_PROFILE_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "duplicate_ids": DUPLICATE_IDS_SQL,
    "conflicting_person_records": CONFLICTING_PERSON_RECORDS_SQL,
    "orphan_person_refs": ORPHAN_PERSON_REFS_SQL,
    "orphan_visit_refs": ORPHAN_VISIT_REFS_SQL,
    "visit_unknown_care_site": VISIT_UNKNOWN_CARE_SITE_SQL,
    "care_site_unknown_location": CARE_SITE_UNKNOWN_LOCATION_SQL,
    "date_order_violations": DATE_ORDER_VIOLATIONS_SQL,
    "events_outside_observation_period": EVENTS_OUTSIDE_OBSERVATION_PERIOD_SQL,
    "events_before_birth": EVENTS_BEFORE_BIRTH_SQL,
    "birth_date_plausibility": BIRTH_DATE_PLAUSIBILITY_SQL,
}
