"""Reference SQL (DuckDB dialect) for the rows each load keeps.

Written by hand from the load rules, independently of the contracts in
:mod:`cdmlake.plans.tables`, so that tests comparing the Spark loads with it
catch mistakes in either. The raw source tables are expected as views named
after them (``tb_person`` and so on).
"""

from __future__ import annotations

# Text to int: optional white space, sign, digits, optional '.digits', white space.
_INT_TEXT = r"TRY_CAST(NULLIF(regexp_extract({c}, '^[ \t\n\r\f\v]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\r\f\v]*$', 1), '') AS INTEGER)"


def int_text(c: str) -> str:
    return _INT_TEXT.format(c=c)


CONFORMED_SQL: dict[str, str] = {
    "location": """
        SELECT * FROM (
          SELECT TRY_CAST(location_id AS INTEGER) AS location_id,
                 substring(city, 1, 50) AS city,
                 substring(state, 1, 2) AS state,
                 substring(county, 1, 20) AS county,
                 substring(location_source_value, 1, 50) AS location_source_value
          FROM tb_location) WHERE location_id IS NOT NULL""",
    "care_site": f"""
        SELECT * FROM (
          SELECT {int_text('care_site_id')} AS care_site_id,
                 substring(care_site_name, 1, 255) AS care_site_name,
                 {int_text('location_id')} AS location_id,
                 substring(care_site_source_value, 1, 50) AS care_site_source_value,
                 substring(place_of_service_source_value, 1, 50) AS place_of_service_source_value
          FROM tb_care_site) WHERE care_site_id IS NOT NULL""",
    "person": f"""
        SELECT * FROM (
          SELECT TRY_CAST(person_id AS INTEGER) AS person_id,
                 {int_text('gender_concept_id')} AS gender_concept_id,
                 TRY_CAST(year_of_birth AS INTEGER) AS year_of_birth,
                 TRY_CAST(month_of_birth AS INTEGER) AS month_of_birth,
                 TRY_CAST(day_of_birth AS INTEGER) AS day_of_birth,
                 CAST(birth_datetime AS TIMESTAMP) AS birth_datetime,
                 {int_text('race_concept_id')} AS race_concept_id,
                 {int_text('ethnicity_concept_id')} AS ethnicity_concept_id,
                 gender_source_value, race_source_value
          FROM tb_person)
        WHERE person_id IS NOT NULL AND gender_concept_id IS NOT NULL AND year_of_birth IS NOT NULL
          AND race_concept_id IS NOT NULL AND ethnicity_concept_id IS NOT NULL""",
    "observation_period": f"""
        SELECT * FROM (
          SELECT TRY_CAST(observation_period_id AS INTEGER) AS observation_period_id,
                 TRY_CAST(person_id AS INTEGER) AS person_id,
                 CAST(observation_period_start_date AS DATE) AS observation_period_start_date,
                 CAST(observation_period_end_date AS DATE) AS observation_period_end_date,
                 {int_text('period_type_concept_id')} AS period_type_concept_id
          FROM tb_observation_period)
        WHERE observation_period_id IS NOT NULL AND person_id IS NOT NULL
          AND observation_period_start_date IS NOT NULL AND observation_period_end_date IS NOT NULL
          AND period_type_concept_id IS NOT NULL""",
    "visit_occurrence": f"""
        SELECT * FROM (
          SELECT TRY_CAST(visit_occurrence_id AS INTEGER) AS visit_occurrence_id,
                 TRY_CAST(person_id AS INTEGER) AS person_id,
                 TRY_CAST(visit_concept_id AS INTEGER) AS visit_concept_id,
                 CAST(visit_start_date AS DATE) AS visit_start_date,
                 CAST(visit_end_date AS DATE) AS visit_end_date,
                 TRY_CAST(visit_type_concept_id AS INTEGER) AS visit_type_concept_id,
                 {int_text('care_site_id')} AS care_site_id
          FROM tb_visit_occurrence)
        WHERE visit_occurrence_id IS NOT NULL AND person_id IS NOT NULL AND visit_concept_id IS NOT NULL
          AND visit_start_date IS NOT NULL AND visit_end_date IS NOT NULL
          AND visit_type_concept_id IS NOT NULL""",
    "condition_occurrence": """
        SELECT * FROM (
          SELECT TRY_CAST(condition_occurrence_id AS INTEGER) AS condition_occurrence_id,
                 TRY_CAST(person_id AS INTEGER) AS person_id,
                 TRY_CAST(condition_concept_id AS INTEGER) AS condition_concept_id,
                 CAST(condition_start_date AS DATE) AS condition_start_date,
                 TRY_CAST(condition_type_concept_id AS INTEGER) AS condition_type_concept_id,
                 TRY_CAST(visit_occurrence_id AS INTEGER) AS visit_occurrence_id
          FROM tb_condition_occurrence)
        WHERE condition_occurrence_id IS NOT NULL AND person_id IS NOT NULL
          AND condition_concept_id IS NOT NULL AND condition_start_date IS NOT NULL
          AND condition_type_concept_id IS NOT NULL""",
    "drug_exposure": f"""
        SELECT * FROM (
          SELECT TRY_CAST(drug_exposure_id AS INTEGER) AS drug_exposure_id,
                 TRY_CAST(person_id AS INTEGER) AS person_id,
                 TRY_CAST(drug_concept_id AS INTEGER) AS drug_concept_id,
                 CAST(drug_exposure_start_date AS DATE) AS drug_exposure_start_date,
                 CAST(drug_exposure_end_datetime AS DATE) AS drug_exposure_end_date,
                 {int_text('drug_type_concept_id')} AS drug_type_concept_id,
                 TRY_CAST(visit_occurrence_id AS INTEGER) AS visit_occurrence_id,
                 substring(drug_source_value, 1, 50) AS drug_source_value
          FROM tb_drug_exposure)
        WHERE drug_exposure_id IS NOT NULL AND person_id IS NOT NULL AND drug_concept_id IS NOT NULL
          AND drug_exposure_start_date IS NOT NULL AND drug_exposure_end_date IS NOT NULL
          AND drug_type_concept_id IS NOT NULL""",
    "measurement": """
        SELECT * FROM (
          SELECT TRY_CAST(measurement_id AS INTEGER) AS measurement_id,
                 TRY_CAST(person_id AS INTEGER) AS person_id,
                 TRY_CAST(measurement_concept_id AS INTEGER) AS measurement_concept_id,
                 CAST(measurement_date AS DATE) AS measurement_date,
                 TRY_CAST(measurement_type_concept_id AS INTEGER) AS measurement_type_concept_id,
                 TRY_CAST(value_as_concept_id AS INTEGER) AS value_as_concept_id,
                 TRY_CAST(visit_occurrence_id AS INTEGER) AS visit_occurrence_id
          FROM tb_measurement)
        WHERE measurement_id IS NOT NULL AND person_id IS NOT NULL AND measurement_concept_id IS NOT NULL
          AND measurement_date IS NOT NULL AND measurement_type_concept_id IS NOT NULL""",
}


def with_conformed(query: str, *tables: str) -> str:
    """Prefix a query with the conformed tables it reads, as CTEs named after them."""
    ctes = ",\n".join(f"{t} AS ({CONFORMED_SQL[t]})" for t in tables)
    return f"WITH {ctes}\n{query}"


def build_sql(tables: tuple[str, ...], select: str, **ctes: str) -> str:
    """A query over conformed tables, with further named CTEs before the final SELECT."""
    parts = [f"{t} AS ({CONFORMED_SQL[t]})" for t in tables]
    parts += [f"{name} AS ({body})" for name, body in ctes.items()]
    return "WITH " + ",\n".join(parts) + "\n" + select
