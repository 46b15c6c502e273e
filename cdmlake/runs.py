"""Ready-to-run jobs over a folder of raw extracts.

Each function takes a SparkSession and the folder holding the raw source
tables (``tb_person.parquet`` and so on) and returns a DataFrame. Jobs that
write place their targets in a fresh folder under the cluster's shared
``spark.checkpoint.dir`` (see :mod:`cdmlake.session`), and return what they
wrote, read back from there.

``overrides`` replaces the path of a target table's source, for example to
read the care site extract from delimited text instead of Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmlake.analytics import (
    approx, conditions, drugs, matching, models, observation, population, self_controlled, treatment, visits,
)
from cdmlake.functions.casts import to_date, to_int, to_timestamp
from cdmlake.jobs import load as L
from cdmlake.jobs.derived import conditions_from_measurements, recovered_drugs
from cdmlake.jobs.missing_visits import assign_visits
from cdmlake.jobs.recovery import conformed_with_extract_time, merge_latest
from cdmlake.jobs.release import RELEASED, release
from cdmlake.jobs.repair import repair_table, target_table
from cdmlake.jobs.snapshot import consistent_snapshot
from cdmlake.operators import audit as audit_ops
from cdmlake.operators.conform import field_column, keep_valid, pad, project
from cdmlake.plans.tables import (
    CARE_SITE,
    CONTRACTS,
    DRUG_EXPOSURE,
    EVENT_DATES,
    LOAD_ORDER,
    LOCATION,
)
from cdmlake.quality import integrity, profiles
from cdmlake.session import new_run_dir
from cdmlake.sources import readers, sinks
from cdmlake.sources.readers import source_paths


def paths_for(source_dir: str, overrides: dict[str, str] | None = None) -> dict[str, str]:
    paths = source_paths(source_dir)
    paths.update(overrides or {})
    return paths


def conformed_table(spark: SparkSession, source_dir: str, table: str,
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """The rows the load of ``table`` returns, computed on read without writing."""
    return L.conformed(spark, CONTRACTS[table], paths_for(source_dir, overrides)[table])


class Conformed:
    """Lazy access to the conformed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None):
        self.spark, self.source_dir, self.overrides = spark, source_dir, overrides

    def __getattr__(self, table: str) -> DataFrame:
        if table not in CONTRACTS:
            raise AttributeError(table)
        return conformed_table(self.spark, self.source_dir, table, self.overrides)


class Loaded:
    """Lazy access to conformed tables already written as Parquet folders.

    ``cdm_root`` holds one folder per target table, as written by
    :func:`write_cdm_parquet`. On a large deployment, reports read these
    instead of conforming the raw extracts again; pass the frames to any
    function in :mod:`cdmlake.analytics` or :mod:`cdmlake.quality`.
    """

    def __init__(self, spark: SparkSession, cdm_root: str):
        self.spark, self.cdm_root = spark, cdm_root.rstrip("/")

    def __getattr__(self, table: str) -> DataFrame:
        if table not in CONTRACTS:
            raise AttributeError(table)
        return self.spark.read.parquet(f"{self.cdm_root}/{table}").select(*CONTRACTS[table].columns)


# ---------------------------------------------------------------- table loads

def load_one(spark: SparkSession, source_dir: str, table: str,
             overrides: dict[str, str] | None = None) -> DataFrame:
    """Load one table into a fresh folder target and return the rows written."""
    target = sinks.FolderTarget(new_run_dir(spark, f"load-{table}"))
    L.load_table(spark, CONTRACTS[table], paths_for(source_dir, overrides)[table], target)
    return target.read(spark, table)


def load_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw persons, drop rows missing a required value, append them."""
    return load_one(spark, source_dir, "person")


def load_observation_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform ready-made observation periods and append them."""
    return load_one(spark, source_dir, "observation_period")


def load_visit_occurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw encounters and append them."""
    return load_one(spark, source_dir, "visit_occurrence")


def load_condition_occurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw diagnoses and append them."""
    return load_one(spark, source_dir, "condition_occurrence")


def load_drug_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw drug records and append them."""
    return load_one(spark, source_dir, "drug_exposure")


def load_care_site(spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Conform facilities and append them; give a .csv path in ``overrides`` for text input."""
    return load_one(spark, source_dir, "care_site", overrides)


def load_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform places, cutting text to target widths, and append them."""
    return load_one(spark, source_dir, "location")


def load_measurement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform coded test results and append them."""
    return load_one(spark, source_dir, "measurement")


def load_all_tables(spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None, target=None) -> DataFrame:
    """Append all eight tables to ``target``, by default a new one, parents first; one audit row per table."""
    target = target or sinks.FolderTarget(new_run_dir(spark, "load-all"))
    audit = L.load_tables(spark, L.ordered_sources(paths_for(source_dir, overrides)), target)
    return audit.select("table_name", "status", "rows_read", "rows_kept", "rows_dropped")


def load_selected(spark: SparkSession, source_dir: str, target, tables: list[str],
                  overrides: dict[str, str] | None = None) -> DataFrame:
    """Append the chosen tables to ``target``, parents first; one audit row per table.

    Rows that earlier runs left there stay. A name that is no table is an error
    before anything is written.
    """
    unknown = sorted(set(tables) - {c.table for c in LOAD_ORDER})
    if unknown:
        raise ValueError(f"no such table: {', '.join(unknown)}")
    chosen = tuple(c for c in LOAD_ORDER if c.table in tables)
    return L.load_tables(spark, L.ordered_sources(paths_for(source_dir, overrides), chosen), target)


def load_selected_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load persons and measurements, then measurements again, into one target; an audit row per run and table."""
    target, rows = sinks.FolderTarget(new_run_dir(spark, "load-selected")), []
    for run, tables in enumerate([["measurement", "person"], ["measurement"]], start=1):
        for r in load_selected(spark, source_dir, target, tables).collect():
            rows.append((run, r.table_name, r.rows_read, r.rows_kept, r.rows_dropped, target.read(spark, r.table_name).count()))
    return spark.createDataFrame(rows, "run int, table_name string, rows_read bigint, rows_kept bigint, "
                                       "rows_dropped bigint, target_rows bigint")


def recover_uncoded_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append drug records that lack only a concept, coded by what equal product texts mean."""
    target = sinks.FolderTarget(new_run_dir(spark, "recover-drugs"))
    target.append(recovered_drugs(_raw(spark, source_dir, "drug_exposure")), "drug_exposure")
    return target.read(spark, "drug_exposure")


def assign_missing_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write diagnoses, drug records and test results with missing visits filled in; one row per record that named none."""
    t = Conformed(spark, source_dir)
    tables = {name: getattr(t, name) for name in ("condition_occurrence", "drug_exposure", "measurement")}
    return assign_visits(tables, t.visit_occurrence, sinks.FolderTarget(new_run_dir(spark, "assigned-visits")))


def consistent_cdm_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a copy of all eight tables fit for primary and foreign keys; what was repaired in each."""
    target = sinks.FolderTarget(new_run_dir(spark, "snapshot"))
    return consistent_snapshot(spark, {c.table: _raw(spark, source_dir, c.table) for c in LOAD_ORDER}, target)


def deidentified_release(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write persons and their records with ids replaced, dates shifted and free text left out; returns them.

    The same secret gives the same keys and dates. Without one, a fresh secret is drawn and forgotten, so later
    releases can't be joined to this one.
    """
    t, target = Conformed(spark, source_dir), sinks.FolderTarget(new_run_dir(spark, "release"))
    release({name: getattr(t, name) for name in RELEASED}, secret or secrets.token_bytes(32), target)
    return target.read(spark, "release")


def repair_tables(spark: SparkSession, source_dir: str, target_root: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Compare the eight targets below ``target_root`` with what the loads return, and repair them; one row per table."""
    found = [repair_table(target_table(spark, target_root, c), conformed_table(spark, source_dir, c.table, overrides), c) for c in LOAD_ORDER]
    return spark.createDataFrame(found, "table_name string, rows_expected bigint, rows_found bigint, rows_missing bigint, rows_surplus bigint")


def load_continue_on_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load location, person from a path that does not exist, and measurement.

    The missing source fails its table; the job reports it and goes on.
    """
    paths = paths_for(source_dir)
    pairs = [
        ("location", paths["location"]),
        ("person", f"{source_dir.rstrip('/')}/missing/tb_person.parquet"),
        ("measurement", paths["measurement"]),
    ]
    target = sinks.FolderTarget(new_run_dir(spark, "load-continue"))
    return L.load_tables(spark, pairs, target, on_error="continue")


def load_all_tables_strict(spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The eight loads under the strict policy; a table with a bad value is not written."""
    target = sinks.FolderTarget(new_run_dir(spark, "load-strict"))
    return L.load_tables_strict(spark, paths_for(source_dir, overrides), target)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each load would read, keep and drop; nothing is written."""
    return L.audit_loads(spark, paths_for(source_dir))


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count of every raw source table."""
    return L.source_row_counts(spark, paths_for(source_dir))


def describe_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of each conformed table with position, type and required flag."""
    return L.describe_schema(spark, paths_for(source_dir))


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every source column a load reads: present, and of a convertible type."""
    return L.validate_source_schemas(spark, paths_for(source_dir))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight tables and keep every row they drop in a quarantine table.

    Kept rows go to their target tables exactly as the plain loads write them;
    dropped rows, with the required columns that were NULL, go to
    ``quarantine`` in the same target. Returns the quarantine table.
    """
    paths = paths_for(source_dir)
    target = sinks.FolderTarget(new_run_dir(spark, "quarantine"))
    L.load_tables(spark, L.ordered_sources(paths), target)
    target.append(L.quarantine_rows(spark, paths), "quarantine")
    return target.read(spark, "quarantine")


def write_cdm_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the eight conformed tables at full width as Parquet folders."""
    return L.write_cdm_parquet(spark, paths_for(source_dir), new_run_dir(spark, "cdm-parquet"))


def pad_cdm_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed drug exposures at the target's full width, unsourced columns NULL."""
    return pad(conformed_table(spark, source_dir, "drug_exposure"), CONTRACTS["drug_exposure"])


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n conformed measurements in a repeatable order, for a check by eye."""
    return audit_ops.preview(conformed_table(spark, source_dir, "measurement"), n)


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the drug exposure extract to a CSV folder and read it back as text."""
    dest = new_run_dir(spark, "export") + "/tb_drug_exposure"
    sinks.export_csv(spark, f"{source_dir.rstrip('/')}/tb_drug_exposure.parquet", dest)
    return sinks.read_csv_export(spark, dest)


def export_csv_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the eight raw extracts, each to its own CSV folder; rows and columns per folder."""
    root = new_run_dir(spark, "export-batch")
    base = source_dir.rstrip("/")
    pairs = [(f"{base}/{c.source_table}.parquet", f"{root}/{c.source_table}") for c in LOAD_ORDER]
    return sinks.export_csv_batch(spark, pairs)


# ------------------------------------------------------------------ analytics
# Each report reads the conformed tables on the fly (conversion and the
# required-column filter fuse into the scan stage) and aggregates them.

def person_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and rows per gender concept and decade of birth."""
    return population.person_demographics(Conformed(spark, source_dir).person)


def person_domain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per person: record counts per table, first and last event dates."""
    t = Conformed(spark, source_dir)
    return population.person_domain_summary(t.person, t.visit_occurrence, t.condition_occurrence,
                                            t.drug_exposure, t.measurement)


def monthly_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed records and persons per clinical table and event month."""
    t = Conformed(spark, source_dir)
    return population.monthly_record_counts(
        {name: (getattr(t, name), col) for name, col in EVENT_DATES.items()})


def age_at_first_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per ten-year age band at their first visit."""
    t = Conformed(spark, source_dir)
    return population.age_at_first_visit(t.person, t.visit_occurrence)


def measurement_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, persons and share of each result code per measurement concept."""
    return population.measurement_value_distribution(Conformed(spark, source_dir).measurement)


def measurements_per_person_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty persons with the most measurement rows."""
    return population.measurements_per_person_top(Conformed(spark, source_dir).measurement)


def visits_per_care_site_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and patients per care site and calendar month."""
    return visits.visits_per_care_site_month(Conformed(spark, source_dir).visit_occurrence)


def visit_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-of-stay statistics per visit concept."""
    return visits.visit_length_stats(Conformed(spark, source_dir).visit_occurrence)


def visits_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and patients per state of the visit's care site."""
    t = Conformed(spark, source_dir)
    return visits.visits_by_state(t.visit_occurrence, t.care_site, t.location)


def readmission_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of inpatient stays readmitted within 30 days, per year."""
    return visits.readmission_30d(Conformed(spark, source_dir).visit_occurrence)


def time_between_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit days and gaps between them, per person."""
    return visits.time_between_visits(Conformed(spark, source_dir).visit_occurrence)


def merge_overlapping_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's overlapping or next-day visits merged into stays."""
    return visits.merge_overlapping_visits(Conformed(spark, source_dir).visit_occurrence)


def visit_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit, the diagnoses, drug records and measurements that refer to it."""
    t = Conformed(spark, source_dir)
    return visits.visit_activity_summary(t.visit_occurrence, t.condition_occurrence, t.drug_exposure,
                                         t.measurement)


def condition_prevalence_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly period prevalence of each condition concept among observed persons."""
    t = Conformed(spark, source_dir)
    return conditions.condition_prevalence_by_year(t.condition_occurrence, t.observation_period)


def condition_incidence_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly new cases of each condition concept among observed persons."""
    t = Conformed(spark, source_dir)
    return conditions.condition_incidence_by_year(t.condition_occurrence, t.observation_period)


def top_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten condition concepts diagnosed in the most persons."""
    return conditions.top_conditions(Conformed(spark, source_dir).condition_occurrence)


def condition_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of condition concepts shared by at least five persons."""
    return conditions.condition_cooccurrence(Conformed(spark, source_dir).condition_occurrence)


def condition_then_drug_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons starting a drug within 30 days of their first diagnosis of concept 2000001."""
    t = Conformed(spark, source_dir)
    return conditions.condition_then_drug_cohort(t.condition_occurrence, t.drug_exposure)


def matched_controls(spark: SparkSession, source_dir: str, condition: int = 2000005, controls: int = 4) -> DataFrame:
    """Persons newly diagnosed with a condition, each with like persons who did not have it by then."""
    t = Conformed(spark, source_dir)
    return matching.matched_controls(t.person, t.condition_occurrence, t.observation_period, condition, controls)


def condition_era(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition eras with a 30-day persistence window."""
    return conditions.condition_era(Conformed(spark, source_dir).condition_occurrence)


def drug_utilization_by_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, persons and exposure days per drug concept."""
    return drugs.drug_utilization_by_concept(Conformed(spark, source_dir).drug_exposure)


def drug_era(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug eras allowing gaps of up to 30 days."""
    return drugs.drug_era(Conformed(spark, source_dir).drug_exposure)


def drug_condition_safety_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug and condition pairs with how much more often the condition follows this drug than others."""
    t = Conformed(spark, source_dir)
    return drugs.drug_condition_safety_signals(t.drug_exposure, t.condition_occurrence)


def self_controlled_drug_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug and condition pairs with how much more often persons are diagnosed just after the drug than at other times."""
    t = Conformed(spark, source_dir)
    return self_controlled.self_controlled_drug_risk(t.drug_exposure, t.condition_occurrence, t.observation_period)


def drug_persistence_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each drug, the share of new users still on it after each number of days."""
    t = Conformed(spark, source_dir)
    return treatment.drug_persistence_curves(t.drug_exposure, t.observation_period)


def treatment_pathways(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders of drugs started in the year after each condition's first diagnosis."""
    t = Conformed(spark, source_dir)
    return treatment.treatment_pathways(t.condition_occurrence, t.drug_exposure, t.observation_period)


def concurrent_drugs_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest number of distinct drugs in use on one day, per person."""
    return drugs.concurrent_drugs_per_person(Conformed(spark, source_dir).drug_exposure)


def merge_observation_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's overlapping or adjacent observation periods merged."""
    return observation.merged_periods(Conformed(spark, source_dir).observation_period)


def observed_person_days_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and person-days under observation per calendar year."""
    return observation.observed_person_days_by_year(Conformed(spark, source_dir).observation_period)


def event_days(t: Conformed) -> DataFrame:
    """Every (person_id, day) on which a conformed clinical event starts or ends."""
    parts = [
        t.visit_occurrence.select("person_id", F.col("visit_start_date").alias("day")),
        t.visit_occurrence.select("person_id", F.col("visit_end_date").alias("day")),
        t.condition_occurrence.select("person_id", F.col("condition_start_date").alias("day")),
        t.drug_exposure.select("person_id", F.col("drug_exposure_start_date").alias("day")),
        t.drug_exposure.select("person_id", F.col("drug_exposure_end_date").alias("day")),
        t.measurement.select("person_id", F.col("measurement_date").alias("day")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def derive_observation_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation periods derived from event dates, split at pauses over a year."""
    return observation.derive_observation_periods(event_days(Conformed(spark, source_dir)))


# ---------------------------------------------------------------- data quality

def _raw_by_target(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    paths = paths_for(source_dir)
    return {c.table: readers.read_source(spark, paths[c.table]) for c in LOAD_ORDER if tables is None or c.table in tables}


def _raw_by_source(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    paths = paths_for(source_dir)
    return {c.source_table: readers.read_source(spark, paths[c.table]) for c in LOAD_ORDER}


def cast_failure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per converted int column: source values present, and those that become NULL."""
    return profiles.cast_failure_profile(_raw_by_target(spark, source_dir))


def truncation_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per width-limited text column: values present, values cut, longest value."""
    contracts = (DRUG_EXPOSURE, CARE_SITE, LOCATION)
    raw = _raw_by_target(spark, source_dir, {c.table for c in contracts})
    return profiles.truncation_profile(raw, contracts)


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw source column: NULLs, NULL fraction and blank text values."""
    return profiles.column_completeness(_raw_by_source(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw source table: rows that repeat another row exactly."""
    return profiles.exact_duplicate_rows(_raw_by_source(spark, source_dir))


# Event date of each raw event table used to decide how late a row arrived.
LATE_EVENT_DATES = {
    "tb_visit_occurrence": "visit_end_date",
    "tb_condition_occurrence": "condition_start_date",
    "tb_drug_exposure": "drug_exposure_start_date",
    "tb_measurement": "measurement_date",
}


def late_arriving_rows(spark: SparkSession, source_dir: str, late_days: int = 90) -> DataFrame:
    """Per event table and extract month: rows exported over 90 days after their event."""
    raw = _raw_by_source(spark, source_dir)
    return profiles.late_arriving_rows({t: (raw[t], c) for t, c in LATE_EVENT_DATES.items()}, late_days)


def duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids occurring in two or more kept rows of a conformed table."""
    t = Conformed(spark, source_dir)
    return integrity.duplicate_ids({c.table: getattr(t, c.table) for c in LOAD_ORDER})


def conflicting_person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons sent more than once with different demographics."""
    return integrity.conflicting_person_records(Conformed(spark, source_dir).person)


CLINICAL_TABLES = ("observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure", "measurement")


def orphan_person_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed clinical records whose person is not a conformed person."""
    t = Conformed(spark, source_dir)
    return integrity.orphan_person_refs(t.person, {n: getattr(t, n) for n in CLINICAL_TABLES})


def orphan_visit_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed records whose visit is missing or belongs to another person."""
    t = Conformed(spark, source_dir)
    names = ("condition_occurrence", "drug_exposure", "measurement")
    return integrity.orphan_visit_refs(t.visit_occurrence, {n: getattr(t, n) for n in names})


def visit_unknown_care_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Care site ids used by visits that no conformed care site carries."""
    t = Conformed(spark, source_dir)
    return integrity.visit_unknown_care_site(t.visit_occurrence, t.care_site)


def care_site_unknown_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed care sites whose location id names no conformed location."""
    t = Conformed(spark, source_dir)
    return integrity.care_site_unknown_location(t.care_site, t.location)


def date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, conformed spans whose end precedes their start."""
    t = Conformed(spark, source_dir)
    return integrity.date_order_violations({
        "observation_period": (t.observation_period, "observation_period_start_date",
                               "observation_period_end_date"),
        "visit_occurrence": (t.visit_occurrence, "visit_start_date", "visit_end_date"),
        "drug_exposure": (t.drug_exposure, "drug_exposure_start_date", "drug_exposure_end_date"),
    })


def _event_tables(t: Conformed) -> dict[str, tuple[DataFrame, str]]:
    return {name: (getattr(t, name), col) for name, col in EVENT_DATES.items()}


def events_outside_observation_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed events dated outside every observation period of their person."""
    t = Conformed(spark, source_dir)
    return integrity.events_outside_observation_period(t.observation_period, _event_tables(t))


def events_before_birth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed events dated in a year before their person's birth year."""
    t = Conformed(spark, source_dir)
    return integrity.events_before_birth(t.person, _event_tables(t))


def birth_date_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed person rows with impossible or inconsistent birth date parts."""
    return integrity.birth_date_plausibility(Conformed(spark, source_dir).person)


# ------------------------------------------------- estimates, samples, models

def approx_distinct_persons_per_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons per measurement concept (HyperLogLog, 1% error)."""
    return approx.approx_distinct_persons_per_concept(Conformed(spark, source_dir).measurement)


def approx_visit_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile length of stay per visit concept."""
    return approx.approx_visit_length_quantiles(Conformed(spark, source_dir).visit_occurrence)


def approx_top_measurement_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement concepts with at least 1% of all results, from one bounded-memory pass."""
    return approx.approx_top_measurement_concepts(Conformed(spark, source_dir).measurement)


def sample_persons_with_records(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """Every conformed measurement of a repeatable 1% sample of persons."""
    return approx.sample_persons(Conformed(spark, source_dir).measurement, fraction, seed)


def readmission_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of a logistic readmission model for every inpatient stay."""
    t = Conformed(spark, source_dir)
    return models.readmission_risk_model(t.person, t.visit_occurrence, t.condition_occurrence,
                                         t.drug_exposure, t.measurement)


def care_site_case_mix_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Care sites clustered by the conditions and drugs recorded at their visits."""
    t = Conformed(spark, source_dir)
    return models.care_site_case_mix_clusters(t.visit_occurrence, t.condition_occurrence, t.drug_exposure)


def care_site_sharing_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Networks of care sites sharing at least three patients."""
    return models.care_site_sharing_components(Conformed(spark, source_dir).visit_occurrence)


def load_condition_from_measurement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the conditions that follow from coded test results; returns them with their measurement."""
    folder, root = source_dir.rstrip("/"), new_run_dir(spark, "load-condition-from-measurement")
    raw = spark.read.parquet(f"{folder}/tb_measurement.parquet")
    found = conditions_from_measurements(
        merge_latest(None, conformed_with_extract_time(raw)), spark.read.parquet(f"{folder}/tb_measurement_condition_map.parquet"),
        conformed_table(spark, source_dir, "condition_occurrence"))
    found.write.parquet(f"{root}/derived")
    derived = spark.read.parquet(f"{root}/derived")
    derived.drop("measurement_id").write.mode("append").parquet(f"{root}/condition_occurrence")
    return derived


# ------------------------------------------------------ single load operators
# Each step of a load on its own, over a real extract, for inspection.

def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return readers.read_source(spark, paths_for(source_dir)[table])


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw measurement extract with its own Parquet schema."""
    return readers.scan_parquet(spark, paths_for(source_dir)["measurement"])


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements projected and converted to the contract's columns, before any row is dropped."""
    return project(_raw(spark, source_dir, "measurement"), CONTRACTS["measurement"])


def rename_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug exposure end dates filled from the differently named source column."""
    raw = _raw(spark, source_dir, "drug_exposure")
    end = [f for f in CONTRACTS["drug_exposure"].fields if f.name == "drug_exposure_end_date"][0]
    return raw.select("drug_exposure_id", field_column(raw, end))


def drop_null_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted measurements without the rows missing a required value."""
    c = CONTRACTS["measurement"]
    return keep_valid(project(_raw(spark, source_dir, "measurement"), c), c)


def pad_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed measurements at the target's full width, unsourced columns NULL."""
    return pad(conformed_table(spark, source_dir, "measurement"), CONTRACTS["measurement"])


def cast_narrow_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """64-bit visit ids narrowed to int; values outside 32 bits become NULL."""

    raw = _raw(spark, source_dir, "visit_occurrence")
    src = raw.schema["visit_occurrence_id"].dataType
    return raw.select(F.col("visit_occurrence_id").alias("source_value"),
                      to_int(F.col("visit_occurrence_id"), src).alias("value"))


def cast_string_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug type codes written as text, parsed to int under the lenient rule."""

    raw = _raw(spark, source_dir, "drug_exposure")
    src = raw.schema["drug_type_concept_id"].dataType
    return raw.select(F.col("drug_type_concept_id").alias("source_value"),
                      to_int(F.col("drug_type_concept_id"), src).alias("value"))


def cast_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation period start times converted to calendar dates."""

    raw = _raw(spark, source_dir, "observation_period")
    c = "observation_period_start_date"
    return raw.select(F.col(c).alias("source_value"), to_date(F.col(c), raw.schema[c].dataType).alias("value"))


def cast_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth date-times converted to session timestamps."""

    raw = _raw(spark, source_dir, "person")
    c = "birth_datetime"
    return raw.select(F.col(c).alias("source_value"), to_timestamp(F.col(c), raw.schema[c].dataType).alias("value"))


def truncate_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location text cut to its target widths by code point."""
    return project(_raw(spark, source_dir, "location"), CONTRACTS["location"]).drop("location_id")


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count of the raw measurement extract."""
    return L.row_count(_raw(spark, source_dir, "measurement"))


def drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and dropped by the measurement load, in one pass."""
    return audit_ops.drop_audit(_raw(spark, source_dir, "measurement"), CONTRACTS["measurement"])


def load_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight loads in order, every source read as Parquet; one audit row per table."""
    target = sinks.FolderTarget(new_run_dir(spark, "load-tables"))
    return L.load_tables(spark, L.ordered_sources(paths_for(source_dir)), target)
