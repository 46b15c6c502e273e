"""Reference SQL (DuckDB dialect) for the analytics reports.

Each constant states what one report returns, over the conformed tables of
:mod:`cdmlake.jobs.conformed_sql`. Where a report sweeps intervals, the SQL
takes the slow, obvious route instead - expanding spans to single days,
joining every pair of stays - so that it checks the Spark plan rather than
repeating it. Tests compare each report with its constant.
"""

from __future__ import annotations

from cdmlake.jobs.conformed_sql import build_sql

PERSON_DEMOGRAPHICS_SQL = build_sql(("person",), """
SELECT gender_concept_id, CAST(floor(year_of_birth / 10.0) * 10 AS INTEGER) AS birth_decade,
       count(DISTINCT person_id) AS persons, count(*) AS rows
FROM person GROUP BY ALL""")

VISITS_PER_CARE_SITE_MONTH_SQL = build_sql(("visit_occurrence",), """
SELECT care_site_id, CAST(date_trunc('month', visit_start_date) AS DATE) AS month,
       count(*) AS visits, count(DISTINCT visit_occurrence_id) AS distinct_visits,
       count(DISTINCT person_id) AS persons,
       count(*) FILTER (WHERE visit_concept_id = 4003) AS inpatient_visits
FROM visit_occurrence GROUP BY ALL""")

# Persons with a (non-reversed) period touching each calendar year.
_OBSERVED = """
SELECT y AS year, count(DISTINCT person_id) AS observed_persons
FROM (SELECT person_id, unnest(range(year(observation_period_start_date),
                                     year(observation_period_end_date) + 1)) AS y
      FROM observation_period
      WHERE observation_period_end_date >= observation_period_start_date)
GROUP BY 1"""

CONDITION_PREVALENCE_BY_YEAR_SQL = build_sql(("condition_occurrence", "observation_period"), """
SELECT condition_concept_id, CAST(rec.year AS INTEGER) AS year, records, persons,
       coalesce(observed_persons, 0) AS observed_persons,
       CASE WHEN observed_persons > 0 THEN 1000.0 * persons / observed_persons END AS per_1000
FROM rec LEFT JOIN observed ON rec.year = observed.year""",
    observed=_OBSERVED,
    rec="""SELECT condition_concept_id, year(condition_start_date) AS year, count(*) AS records,
                  count(DISTINCT person_id) AS persons FROM condition_occurrence GROUP BY ALL""")

CONDITION_INCIDENCE_BY_YEAR_SQL = build_sql(("condition_occurrence", "observation_period"), """
SELECT condition_concept_id, CAST(c.year AS INTEGER) AS year, new_cases, new_cases_observed,
       coalesce(observed_persons, 0) AS observed_persons,
       CASE WHEN observed_persons > 0 THEN 1000.0 * new_cases_observed / observed_persons END AS per_1000
FROM cases c LEFT JOIN observed o ON c.year = o.year""",
    observed=_OBSERVED,
    firsts="""SELECT person_id, condition_concept_id, min(condition_start_date) AS d
              FROM condition_occurrence GROUP BY ALL""",
    cases="""SELECT condition_concept_id, year(d) AS year, count(*) AS new_cases,
                    count(*) FILTER (WHERE EXISTS (
                        SELECT 1 FROM observation_period p WHERE p.person_id = f.person_id
                          AND f.d BETWEEN p.observation_period_start_date AND p.observation_period_end_date))
                      AS new_cases_observed
             FROM firsts f GROUP BY ALL""")

TOP_CONDITIONS_SQL = build_sql(("condition_occurrence",), """
SELECT CAST(row_number() OVER (ORDER BY persons DESC, records DESC, condition_concept_id) AS INTEGER) AS rank,
       condition_concept_id, persons, records
FROM per ORDER BY persons DESC, records DESC, condition_concept_id LIMIT 10""",
    per="""SELECT condition_concept_id, count(DISTINCT person_id) AS persons, count(*) AS records
           FROM condition_occurrence GROUP BY ALL""")

DRUG_UTILIZATION_BY_CONCEPT_SQL = build_sql(("drug_exposure",), """
SELECT drug_concept_id, count(*) AS records, count(DISTINCT person_id) AS persons,
       CAST(coalesce(sum(drug_exposure_end_date - drug_exposure_start_date + 1)
            FILTER (WHERE drug_exposure_end_date >= drug_exposure_start_date), 0) AS BIGINT) AS exposure_days,
       avg(drug_exposure_end_date - drug_exposure_start_date + 1)
            FILTER (WHERE drug_exposure_end_date >= drug_exposure_start_date) AS mean_days,
       count(*) FILTER (WHERE drug_exposure_end_date < drug_exposure_start_date) AS reversed_records
FROM drug_exposure GROUP BY ALL""")

MEASUREMENT_VALUE_DISTRIBUTION_SQL = build_sql(("measurement",), """
SELECT measurement_concept_id, value_as_concept_id, count(*) AS rows, count(DISTINCT person_id) AS persons,
       count(*) / sum(count(*)) OVER (PARTITION BY measurement_concept_id) AS share
FROM measurement GROUP BY measurement_concept_id, value_as_concept_id""")

PERSON_DOMAIN_SUMMARY_SQL = build_sql(
    ("person", "visit_occurrence", "condition_occurrence", "drug_exposure", "measurement"), """
SELECT i.person_id,
       i.person_id IN (SELECT person_id FROM person) AS in_person,
       (SELECT count(*) FROM visit_occurrence v WHERE v.person_id = i.person_id) AS visits,
       (SELECT count(*) FROM condition_occurrence c WHERE c.person_id = i.person_id) AS conditions,
       (SELECT count(*) FROM drug_exposure d WHERE d.person_id = i.person_id) AS drugs,
       (SELECT count(*) FROM measurement m WHERE m.person_id = i.person_id) AS measurements,
       (SELECT min(e) FROM ev WHERE ev.person_id = i.person_id) AS first_event_date,
       (SELECT max(e) FROM ev WHERE ev.person_id = i.person_id) AS last_event_date
FROM ids i""",
    ids="""SELECT person_id FROM person UNION SELECT person_id FROM visit_occurrence
           UNION SELECT person_id FROM condition_occurrence UNION SELECT person_id FROM drug_exposure
           UNION SELECT person_id FROM measurement""",
    ev="""SELECT person_id, visit_start_date AS e FROM visit_occurrence
          UNION ALL SELECT person_id, visit_end_date FROM visit_occurrence
          UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence
          UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure
          UNION ALL SELECT person_id, drug_exposure_end_date FROM drug_exposure
          UNION ALL SELECT person_id, measurement_date FROM measurement""")

VISIT_LENGTH_STATS_SQL = build_sql(("visit_occurrence",), """
SELECT visit_concept_id, count(*) AS visits, count(*) FILTER (WHERE len < 0) AS reversed,
       avg(len) FILTER (WHERE len >= 0) AS mean_days,
       CAST(max(len) FILTER (WHERE len >= 0) AS INTEGER) AS max_days,
       CAST(coalesce(sum(len) FILTER (WHERE len >= 0), 0) AS BIGINT) AS total_days,
       count(*) FILTER (WHERE len = 0) AS same_day
FROM (SELECT DISTINCT *, visit_end_date - visit_start_date AS len FROM visit_occurrence) GROUP BY ALL""")

MONTHLY_RECORD_COUNTS_SQL = build_sql(
    ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement"), """
SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS records,
       count(DISTINCT person_id) AS persons
FROM (SELECT 'visit_occurrence' AS table_name, visit_start_date AS d, person_id FROM visit_occurrence
      UNION ALL SELECT 'condition_occurrence', condition_start_date, person_id FROM condition_occurrence
      UNION ALL SELECT 'drug_exposure', drug_exposure_start_date, person_id FROM drug_exposure
      UNION ALL SELECT 'measurement', measurement_date, person_id FROM measurement)
GROUP BY ALL""")

VISITS_BY_STATE_SQL = build_sql(("visit_occurrence", "care_site", "location"), """
SELECT state, count(*) AS visits, count(DISTINCT person_id) AS persons,
       count(DISTINCT care_site_id) AS care_sites
FROM (SELECT v.person_id, v.care_site_id, s.state
      FROM visit_occurrence v
      LEFT JOIN (SELECT DISTINCT c.care_site_id, l.state FROM care_site c
                 JOIN location l ON c.location_id = l.location_id WHERE l.state IS NOT NULL) s
        ON v.care_site_id = s.care_site_id)
GROUP BY ALL""")

READMISSION_30D_SQL = build_sql(("visit_occurrence",), """
SELECT CAST(year(s.visit_end_date) AS INTEGER) AS year, count(*) AS stays,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM stays o WHERE o.person_id = s.person_id
             AND o.visit_start_date > s.visit_end_date
             AND o.visit_start_date <= s.visit_end_date + 30)) AS readmitted,
       readmitted / stays AS rate
FROM stays s GROUP BY ALL""",
    stays="""SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date, visit_end_date
             FROM visit_occurrence
             WHERE visit_concept_id = 4003 AND visit_end_date >= visit_start_date""")

TIME_BETWEEN_VISITS_SQL = build_sql(("visit_occurrence",), """
SELECT person_id, count(*) AS visit_days, min(d) AS first_visit, max(d) AS last_visit,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN count(*) > 1 THEN (max(d) - min(d)) / (count(*) - 1) END AS mean_gap_days
FROM (SELECT person_id, d, d - lag(d) OVER (PARTITION BY person_id ORDER BY d) AS gap
      FROM (SELECT DISTINCT person_id, visit_start_date AS d FROM visit_occurrence))
GROUP BY ALL""")

AGE_AT_FIRST_VISIT_SQL = build_sql(("person", "visit_occurrence"), """
SELECT CAST(floor((year(fv) - birth_year) / 10.0) * 10 AS INTEGER) AS band, count(*) AS persons
FROM (SELECT person_id, min(year_of_birth) AS birth_year FROM person GROUP BY 1) b
JOIN (SELECT person_id, min(visit_start_date) AS fv FROM visit_occurrence GROUP BY 1) f USING (person_id)
GROUP BY ALL""")

CONDITION_COOCCURRENCE_SQL = build_sql(("condition_occurrence",), """
SELECT a.c AS concept_a, b.c AS concept_b, count(*) AS persons,
       (SELECT count(DISTINCT person_id) FROM condition_occurrence x WHERE x.condition_concept_id = a.c) AS persons_a,
       (SELECT count(DISTINCT person_id) FROM condition_occurrence x WHERE x.condition_concept_id = b.c) AS persons_b
FROM pc a JOIN pc b ON a.person_id = b.person_id AND a.c < b.c
GROUP BY a.c, b.c HAVING count(*) >= 5""",
    pc="SELECT DISTINCT person_id, condition_concept_id AS c FROM condition_occurrence")

CONDITION_THEN_DRUG_COHORT_SQL = build_sql(("condition_occurrence", "drug_exposure"), """
SELECT i.person_id, i.index_date, min(d.drug_exposure_start_date) AS first_drug_date,
       count(DISTINCT d.drug_concept_id) AS drug_concepts
FROM idx i JOIN drug_exposure d ON d.person_id = i.person_id
 AND d.drug_exposure_start_date BETWEEN i.index_date AND i.index_date + 30
GROUP BY ALL""",
    idx="""SELECT person_id, min(condition_start_date) AS index_date FROM condition_occurrence
           WHERE condition_concept_id = 2000001 GROUP BY 1""")

MEASUREMENTS_PER_PERSON_TOP_SQL = build_sql(("measurement",), """
SELECT CAST(row_number() OVER (ORDER BY measurements DESC, person_id) AS INTEGER) AS rank,
       person_id, measurements, concepts, measurements / (SELECT count(*) FROM measurement) AS share
FROM (SELECT person_id, count(*) AS measurements, count(DISTINCT measurement_concept_id) AS concepts
      FROM measurement GROUP BY 1)
ORDER BY measurements DESC, person_id LIMIT 20""")

# Eras and merged spans: a record opens a new group when its start is more
# than the allowed gap after the latest end of all earlier records of the key.
CONDITION_ERA_SQL = build_sql(("condition_occurrence",), """
SELECT person_id, condition_concept_id, min(d) AS condition_era_start_date,
       max(d) AS condition_era_end_date, count(*) AS condition_occurrence_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY person_id, condition_concept_id ORDER BY d, rn) AS era
      FROM (SELECT *, CASE WHEN d - max(d) OVER (PARTITION BY person_id, condition_concept_id ORDER BY d, rn
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 30 THEN 0 ELSE 1 END AS opens
            FROM (SELECT person_id, condition_concept_id, condition_start_date AS d,
                         row_number() OVER () AS rn FROM condition_occurrence)))
GROUP BY person_id, condition_concept_id, era""")

DRUG_ERA_SQL = build_sql(("drug_exposure",), """
SELECT e.person_id, e.drug_concept_id, e.s AS drug_era_start_date, e.e AS drug_era_end_date,
       e.n AS drug_exposure_count,
       CAST((e.e - e.s + 1) - (SELECT count(DISTINCT day) FROM days x
             WHERE x.person_id = e.person_id AND x.drug_concept_id = e.drug_concept_id
               AND x.day BETWEEN e.s AND e.e) AS INTEGER) AS gap_days
FROM eras e""",
    spans="""SELECT person_id, drug_concept_id, drug_exposure_start_date AS s,
                    greatest(drug_exposure_start_date, drug_exposure_end_date) AS e,
                    row_number() OVER () AS rn FROM drug_exposure""",
    flagged="""SELECT *, CASE WHEN s - max(e) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, rn
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 30 THEN 0 ELSE 1 END AS opens
               FROM spans""",
    grouped="""SELECT *, sum(opens) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, rn) AS era
               FROM flagged""",
    eras="""SELECT person_id, drug_concept_id, era, min(s) AS s, max(e) AS e, count(*) AS n
            FROM grouped GROUP BY ALL""",
    days="""SELECT DISTINCT person_id, drug_concept_id, CAST(unnest(range(s, e + 1, INTERVAL 1 DAY)) AS DATE) AS day
            FROM spans""")

MERGE_OVERLAPPING_VISITS_SQL = build_sql(("visit_occurrence",), """
SELECT person_id, min(visit_start_date) AS stay_start, max(visit_end_date) AS stay_end,
       count(DISTINCT visit_occurrence_id) AS visits, count(*) AS rows
FROM (SELECT *, sum(opens) OVER (PARTITION BY person_id ORDER BY visit_start_date, rn) AS stay
      FROM (SELECT *, CASE WHEN visit_start_date - max(visit_end_date) OVER (
                             PARTITION BY person_id ORDER BY visit_start_date, rn
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 1 THEN 0 ELSE 1 END AS opens
            FROM (SELECT *, row_number() OVER () AS rn FROM visit_occurrence
                  WHERE visit_end_date >= visit_start_date)))
GROUP BY person_id, stay""")

MERGE_OBSERVATION_PERIODS_SQL = build_sql(("observation_period",), """
SELECT person_id, min(s) AS period_start, max(e) AS period_end, count(*) AS source_periods
FROM (SELECT *, sum(opens) OVER (PARTITION BY person_id ORDER BY s, rn) AS grp
      FROM (SELECT *, CASE WHEN s - max(e) OVER (PARTITION BY person_id ORDER BY s, rn
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 1 THEN 0 ELSE 1 END AS opens
            FROM (SELECT person_id, observation_period_start_date AS s, observation_period_end_date AS e,
                         row_number() OVER () AS rn FROM observation_period WHERE observation_period_end_date
                         >= observation_period_start_date)))
GROUP BY person_id, grp""")

OBSERVED_PERSON_DAYS_BY_YEAR_SQL = build_sql(("observation_period",), """
SELECT CAST(year(day) AS INTEGER) AS year, count(DISTINCT person_id) AS persons, count(*) AS person_days
FROM (SELECT DISTINCT person_id, CAST(unnest(range(observation_period_start_date,
                           observation_period_end_date + 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM observation_period WHERE observation_period_end_date >= observation_period_start_date)
GROUP BY 1""")

CONCURRENT_DRUGS_PER_PERSON_SQL = build_sql(("drug_exposure",), """
SELECT person_id, max(n) AS max_concurrent, min(day) FILTER (WHERE n = mx) AS first_day
FROM (SELECT *, max(n) OVER (PARTITION BY person_id) AS mx
      FROM (SELECT person_id, day, count(DISTINCT drug_concept_id) AS n
            FROM (SELECT person_id, drug_concept_id,
                         CAST(unnest(range(drug_exposure_start_date,
                              greatest(drug_exposure_start_date, drug_exposure_end_date) + 1,
                              INTERVAL 1 DAY)) AS DATE) AS day FROM drug_exposure)
            GROUP BY 1, 2))
GROUP BY 1""")

VISIT_ACTIVITY_SUMMARY_SQL = build_sql(
    ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement"), """
SELECT v.visit_occurrence_id, v.visit_rows,
       (SELECT count(*) FROM condition_occurrence c WHERE c.visit_occurrence_id = v.visit_occurrence_id) AS conditions,
       (SELECT count(*) FROM drug_exposure d WHERE d.visit_occurrence_id = v.visit_occurrence_id) AS drugs,
       (SELECT count(*) FROM measurement m WHERE m.visit_occurrence_id = v.visit_occurrence_id) AS measurements
FROM (SELECT visit_occurrence_id, count(*) AS visit_rows FROM visit_occurrence GROUP BY 1) v""")

DERIVE_OBSERVATION_PERIODS_SQL = build_sql(
    ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement"), """
SELECT person_id, min(day) AS period_start, max(day) AS period_end, count(*) AS event_days
FROM (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 365 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY person_id ORDER BY day) AS grp
      FROM (SELECT *, day - lag(day) OVER (PARTITION BY person_id ORDER BY day) AS gap
            FROM (SELECT DISTINCT person_id, day FROM (
                    SELECT person_id, visit_start_date AS day FROM visit_occurrence
                    UNION ALL SELECT person_id, visit_end_date FROM visit_occurrence
                    UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence
                    UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure
                    UNION ALL SELECT person_id, drug_exposure_end_date FROM drug_exposure
                    UNION ALL SELECT person_id, measurement_date FROM measurement))))
GROUP BY person_id, grp""")

ANALYTICS_SQL: dict[str, str] = {
    "person_demographics": PERSON_DEMOGRAPHICS_SQL,
    "visits_per_care_site_month": VISITS_PER_CARE_SITE_MONTH_SQL,
    "condition_prevalence_by_year": CONDITION_PREVALENCE_BY_YEAR_SQL,
    "condition_incidence_by_year": CONDITION_INCIDENCE_BY_YEAR_SQL,
    "top_conditions": TOP_CONDITIONS_SQL,
    "drug_utilization_by_concept": DRUG_UTILIZATION_BY_CONCEPT_SQL,
    "measurement_value_distribution": MEASUREMENT_VALUE_DISTRIBUTION_SQL,
    "person_domain_summary": PERSON_DOMAIN_SUMMARY_SQL,
    "visit_length_stats": VISIT_LENGTH_STATS_SQL,
    "monthly_record_counts": MONTHLY_RECORD_COUNTS_SQL,
    "visits_by_state": VISITS_BY_STATE_SQL,
    "readmission_30d": READMISSION_30D_SQL,
    "time_between_visits": TIME_BETWEEN_VISITS_SQL,
    "age_at_first_visit": AGE_AT_FIRST_VISIT_SQL,
    "condition_cooccurrence": CONDITION_COOCCURRENCE_SQL,
    "condition_then_drug_cohort": CONDITION_THEN_DRUG_COHORT_SQL,
    "measurements_per_person_top": MEASUREMENTS_PER_PERSON_TOP_SQL,
    "condition_era": CONDITION_ERA_SQL,
    "drug_era": DRUG_ERA_SQL,
    "merge_overlapping_visits": MERGE_OVERLAPPING_VISITS_SQL,
    "merge_observation_periods": MERGE_OBSERVATION_PERIODS_SQL,
    "observed_person_days_by_year": OBSERVED_PERSON_DAYS_BY_YEAR_SQL,
    "concurrent_drugs_per_person": CONCURRENT_DRUGS_PER_PERSON_SQL,
    "visit_activity_summary": VISIT_ACTIVITY_SUMMARY_SQL,
    "derive_observation_periods": DERIVE_OBSERVATION_PERIODS_SQL,
}
