"""Integrity checks across conformed tables: duplicates, orphans, dates out of place.

The loads enforce only types, widths and required values. These checks look
at what they let through: repeated ids, references to persons, visits, care
sites and locations that do not exist, reversed spans, events outside
observation or before birth, and impossible birth dates.

Large tables are reduced before they meet: records are counted per
(person, day) or per (visit, person) first, so a person or visit holding a
large share of the rows contributes one row per key to any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.analytics.observation import merged_periods
from cdmlake.operators.frames import union_all
from cdmlake.operators.joins import broadcast_if_small



def duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more kept rows: copies, and distinct versions among them.

    ``tables`` maps target name to conformed frame; the id is its first column.
    """
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(versions.groupBy(key).agg(
            F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
        ).where(F.col("copies") >= 2).select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"), "copies", "versions"))
    return union_all(frames)


def conflicting_person_records(person: DataFrame) -> DataFrame:
    """Persons sent as two or more different rows, with how their demographics differ."""
    versions = person.groupBy(*person.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.countDistinct("gender_concept_id").alias("gender_values"),
        F.countDistinct("year_of_birth").alias("birth_year_values"),
        F.min("year_of_birth").alias("min_year_of_birth"),
        F.max("year_of_birth").alias("max_year_of_birth"),
    ).where(F.col("versions") >= 2)


def _stack_counts(tables: dict[str, DataFrame], keys: list, where=None) -> DataFrame:
    """Rows of several tables counted per key, stacked with a table_name column.

    Counting per key before stacking means a hot key reaches the joins that
    follow as a single row per table.
    """
    frames = []
    for name, df in tables.items():
        src = df if where is None else df.where(where)
        frames.append(src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("table_name"), "*"))
    return union_all(frames)


def _per_table(tagged: DataFrame, names: list[str], *aggs) -> DataFrame:
    """Aggregate per table_name, keeping every table (zero rows included) in ``names`` order."""
    out = tagged.groupBy("table_name").agg(*aggs)
    spark = tagged.sparkSession
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "table_name string, _pos int")
    return F.broadcast(order).join(out, "table_name", "left").orderBy("_pos").drop("_pos")


def _sum_n(cond=None):
    n = F.col("n") if cond is None else F.when(cond, F.col("n"))
    return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")


def orphan_person_refs(person: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per clinical table: kept rows, rows whose person is unknown, and such persons.

    All tables are counted per person and stacked, then meet the person ids
    in a single join.
    """
    persons = person.select("person_id").distinct().withColumn("known", F.lit(True))
    tagged = _stack_counts(tables, ["person_id"]).join(persons, "person_id", "left")
    orphan = F.col("known").isNull()
    out = _per_table(tagged, list(tables), _sum_n().alias("rows"), _sum_n(orphan).alias("orphan_rows"),
                     F.count_if(orphan).alias("orphan_persons"))
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("rows", "orphan_rows", "orphan_persons")])


def orphan_visit_refs(visits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per clinical table: rows naming a visit, naming an unknown visit, or another person's visit."""
    visit_ids = visits.select("visit_occurrence_id").distinct().withColumn("visit_known", F.lit(True))
    owners = visits.select("visit_occurrence_id", "person_id").distinct().withColumn("owner_known", F.lit(True))
    refs = _stack_counts(tables, ["visit_occurrence_id", "person_id"], F.col("visit_occurrence_id").isNotNull())
    tagged = refs.join(visit_ids, "visit_occurrence_id", "left").join(
        owners, ["visit_occurrence_id", "person_id"], "left")
    missing = F.col("visit_known").isNull()
    other = F.col("visit_known") & F.col("owner_known").isNull()
    out = _per_table(tagged, list(tables), _sum_n().alias("with_visit"), _sum_n(missing).alias("missing_visit"),
                     _sum_n(other).alias("other_person"))
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("with_visit", "missing_visit", "other_person")])


def visit_unknown_care_site(visits: DataFrame, care_sites: DataFrame) -> DataFrame:
    """Care site ids used by visits that no conformed care site carries, with visit counts."""
    known = broadcast_if_small(care_sites.select("care_site_id").distinct())
    per = visits.where(F.col("care_site_id").isNotNull()).groupBy("care_site_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per.join(known, "care_site_id", "left_anti").groupBy("care_site_id").agg(
        F.sum("n").alias("visits"), F.count("person_id").alias("persons"))


def care_site_unknown_location(care_sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Care sites whose location id names no conformed location."""
    known = broadcast_if_small(locations.select("location_id").distinct())
    return care_sites.where(F.col("location_id").isNotNull()).join(known, "location_id", "left_anti") \
        .groupBy("care_site_id", "location_id").agg(F.count(F.lit(1)).alias("rows"))


def date_order_violations(spans: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per table: kept rows, rows ending before they start, and the largest such reversal."""
    frames = []
    for name, (df, start, end) in spans.items():
        back = F.datediff(F.col(start), F.col(end))
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(end) < F.col(start)).alias("reversed_rows"),
            F.max(F.when(back > 0, back)).cast("int").alias("max_reversal_days"),
        ).select(F.lit(name).alias("table_name"), "rows", "reversed_rows", "max_reversal_days"))
    return union_all(frames)


def _event_days(events: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    return _stack_counts({name: df.select("person_id", F.col(col).alias("day"))
                          for name, (df, col) in events.items()}, ["person_id", "day"])


def events_outside_observation_period(periods: DataFrame, events: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per event table: rows, rows outside every period of their person, rows of persons with none.

    Events of all tables are counted per (person, day) and stacked; periods
    are merged (they may overlap), so a left range join matches each event day
    to at most one period, and the merged periods are built once for all tables.
    """
    merged = merged_periods(periods).select(F.col("person_id").alias("p"), "period_start", "period_end")
    has_period = periods.select("person_id").distinct().withColumn("has_period", F.lit(True))
    days = _event_days(events)
    inside = (days.person_id == merged.p) & days.day.between(merged.period_start, merged.period_end)
    tagged = days.join(merged, inside, "left").join(has_period, "person_id", "left")
    out = _per_table(tagged, list(events), _sum_n().alias("rows"),
                     _sum_n(F.col("period_start").isNull()).alias("outside_rows"),
                     _sum_n(F.col("has_period").isNull()).alias("no_period_rows"))
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("rows", "outside_rows", "no_period_rows")])


def events_before_birth(person: DataFrame, events: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per event table: rows whose person has a birth year, and those dated in an earlier year."""
    birth = person.groupBy("person_id").agg(F.min("year_of_birth").alias("birth_year"))
    years = _stack_counts({name: df.select("person_id", F.year(col).alias("year"))
                           for name, (df, col) in events.items()}, ["person_id", "year"])
    tagged = years.join(birth, "person_id")
    out = _per_table(tagged, list(events), _sum_n().alias("checked"),
                     _sum_n(F.col("year") < F.col("birth_year")).alias("before_birth"))
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("checked", "before_birth")])


# The checks of birth_date_plausibility, in output order.
BIRTH_CHECKS = ("month_out_of_range", "day_out_of_range", "datetime_mismatch", "missing_month_day")


def birth_date_plausibility(person: DataFrame) -> DataFrame:
    """Per check: kept person rows, and rows failing it."""
    y, m, d, ts = F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"), F.col("birth_datetime")
    valid_month = m.between(1, 12)
    # Days in the month of birth in the year of birth; leap years count.
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    month_end = (F.when(m == 2, F.when(leap, 29).otherwise(28))
                 .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    checks = {
        "month_out_of_range": m.isNotNull() & ~valid_month,
        "day_out_of_range": d.isNotNull() & (~d.between(1, 31) | (valid_month & (d > month_end))),
        "datetime_mismatch": ts.isNotNull() & (
            (F.year(ts) != y) | (m.isNotNull() & (F.month(ts) != m))
            | (d.isNotNull() & (F.dayofmonth(ts) != d))),
        "missing_month_day": m.isNull() | d.isNull(),
    }
    wide = person.agg(F.count(F.lit(1)).alias("checked"),
                      *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("check_name"), F.col(k).alias("failing_rows")) for k in BIRTH_CHECKS])
    return wide.select("checked", F.explode(rows).alias("r")).select(
        "r.check_name", "checked", "r.failing_rows")
