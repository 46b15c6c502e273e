"""The eight target tables of the load, as contracts.

53 output columns, 34 of them required. Types of the unsourced (padded)
columns: ids, ``refills`` and ``days_supply`` are int, ``*_date`` date,
``*_datetime`` timestamp, ``quantity``, ``value_as_number`` and ``range_*``
decimal(38,10), the rest string.
"""

from __future__ import annotations

from cdmlake.plans.contracts import Contract, Field

LOCATION = Contract(
    table="location",
    source_table="tb_location",
    fields=(
        Field("location_id", "int", required=True),
        Field("city", "string", width=50),
        Field("state", "string", width=2),
        Field("county", "string", width=20),
        Field("location_source_value", "string", width=50),
    ),
    unsourced=(("address_1", "string"), ("address_2", "string"), ("zip", "string")),
)

CARE_SITE = Contract(
    table="care_site",
    source_table="tb_care_site",
    fields=(
        Field("care_site_id", "int", required=True),
        Field("care_site_name", "string", width=255),
        Field("location_id", "int"),
        Field("care_site_source_value", "string", width=50),
        Field("place_of_service_source_value", "string", width=50),
    ),
    unsourced=(("place_of_service_concept_id", "int"),),
)

PERSON = Contract(
    table="person",
    source_table="tb_person",
    fields=(
        Field("person_id", "int", required=True),
        Field("gender_concept_id", "int", required=True),
        Field("year_of_birth", "int", required=True),
        Field("month_of_birth", "int"),
        Field("day_of_birth", "int"),
        Field("birth_datetime", "timestamp"),
        Field("race_concept_id", "int", required=True),
        Field("ethnicity_concept_id", "int", required=True),
        Field("gender_source_value", "string", convert=False),
        Field("race_source_value", "string", convert=False),
    ),
)

OBSERVATION_PERIOD = Contract(
    table="observation_period",
    source_table="tb_observation_period",
    fields=(
        Field("observation_period_id", "int", required=True),
        Field("person_id", "int", required=True),
        Field("observation_period_start_date", "date", required=True),
        Field("observation_period_end_date", "date", required=True),
        Field("period_type_concept_id", "int", required=True),
    ),
)

VISIT_OCCURRENCE = Contract(
    table="visit_occurrence",
    source_table="tb_visit_occurrence",
    fields=(
        Field("visit_occurrence_id", "int", required=True),
        Field("person_id", "int", required=True),
        Field("visit_concept_id", "int", required=True),
        Field("visit_start_date", "date", required=True),
        Field("visit_end_date", "date", required=True),
        Field("visit_type_concept_id", "int", required=True),
        Field("care_site_id", "int"),
    ),
    unsourced=(
        ("visit_start_datetime", "timestamp"),
        ("visit_end_datetime", "timestamp"),
        ("provider_id", "int"),
        ("visit_source_value", "string"),
        ("visit_source_concept_id", "int"),
        ("admitting_source_concept_id", "int"),
        ("admitting_source_value", "string"),
        ("discharge_to_concept_id", "int"),
        ("discharge_to_source_value", "string"),
        ("preceding_visit_occurrence_id", "int"),
    ),
)

CONDITION_OCCURRENCE = Contract(
    table="condition_occurrence",
    source_table="tb_condition_occurrence",
    fields=(
        Field("condition_occurrence_id", "int", required=True),
        Field("person_id", "int", required=True),
        Field("condition_concept_id", "int", required=True),
        Field("condition_start_date", "date", required=True),
        Field("condition_type_concept_id", "int", required=True),
        Field("visit_occurrence_id", "int"),
    ),
    unsourced=(
        ("condition_start_datetime", "timestamp"),
        ("condition_end_date", "date"),
        ("condition_end_datetime", "timestamp"),
        ("condition_status_concept_id", "int"),
        ("stop_reason", "string"),
        ("provider_id", "int"),
        ("visit_detail_id", "int"),
        ("condition_source_value", "string"),
        ("condition_source_concept_id", "int"),
        ("condition_status_source_value", "string"),
    ),
)

DRUG_EXPOSURE = Contract(
    table="drug_exposure",
    source_table="tb_drug_exposure",
    fields=(
        Field("drug_exposure_id", "int", required=True),
        Field("person_id", "int", required=True),
        Field("drug_concept_id", "int", required=True),
        Field("drug_exposure_start_date", "date", required=True),
        # The source names this column a datetime, but it holds the end date.
        Field("drug_exposure_end_date", "date", required=True, source="drug_exposure_end_datetime"),
        Field("drug_type_concept_id", "int", required=True),
        Field("visit_occurrence_id", "int"),
        Field("drug_source_value", "string", width=50),
    ),
    unsourced=(
        ("drug_exposure_start_datetime", "timestamp"),
        ("drug_exposure_end_datetime", "timestamp"),
        ("verbatim_end_date", "date"),
        ("stop_reason", "string"),
        ("refills", "int"),
        ("quantity", "decimal(38,10)"),
        ("days_supply", "int"),
        ("sig", "string"),
        ("route_concept_id", "int"),
        ("lot_number", "string"),
        ("provider_id", "int"),
        ("visit_detail_id", "int"),
        ("drug_source_concept_id", "int"),
        ("route_source_value", "string"),
        ("dose_unit_source_value", "string"),
    ),
)

MEASUREMENT = Contract(
    table="measurement",
    source_table="tb_measurement",
    fields=(
        Field("measurement_id", "int", required=True),
        Field("person_id", "int", required=True),
        Field("measurement_concept_id", "int", required=True),
        Field("measurement_date", "date", required=True),
        Field("measurement_type_concept_id", "int", required=True),
        Field("value_as_concept_id", "int"),
        Field("visit_occurrence_id", "int"),
    ),
    unsourced=(
        ("measurement_datetime", "timestamp"),
        ("measurement_time", "string"),
        ("operator_concept_id", "int"),
        ("value_as_number", "decimal(38,10)"),
        ("unit_concept_id", "int"),
        ("range_low", "decimal(38,10)"),
        ("range_high", "decimal(38,10)"),
        ("provider_id", "int"),
        ("visit_detail_id", "int"),
        ("measurement_source_value", "string"),
        ("measurement_source_concept_id", "int"),
        ("unit_source_value", "string"),
        ("value_source_value", "string"),
    ),
)

# Parents before children: places, facilities, persons, then event tables.
LOAD_ORDER: tuple[Contract, ...] = (
    LOCATION,
    CARE_SITE,
    PERSON,
    OBSERVATION_PERIOD,
    VISIT_OCCURRENCE,
    CONDITION_OCCURRENCE,
    DRUG_EXPOSURE,
    MEASUREMENT,
)

CONTRACTS: dict[str, Contract] = {c.table: c for c in LOAD_ORDER}

# The four tables of clinical events and the date that places each row in time.
EVENT_DATES: dict[str, str] = {
    "visit_occurrence": "visit_start_date",
    "condition_occurrence": "condition_start_date",
    "drug_exposure": "drug_exposure_start_date",
    "measurement": "measurement_date",
}


def contract(table: str) -> Contract:
    """Look up a contract by target table name or source table name."""
    if table in CONTRACTS:
        return CONTRACTS[table]
    for c in LOAD_ORDER:
        if c.source_table == table:
            return c
    raise KeyError(f"no contract for table {table!r}")
