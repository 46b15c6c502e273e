"""Self-controlled case series: a drug's risk estimated within persons, who serve as their own controls.

Whatever stays the same in a person, such as age group, habits or chronic disease, cannot
bias the comparison of their days after a drug with their other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.analytics.drugs import START
from cdmlake.analytics.observation import merged_periods
from cdmlake.operators.intervals import GROUP, chain
from cdmlake.session import checkpoint_root

PAIR = ["drug_concept_id", "condition_concept_id"]
PRECISION = 1e-12  # of the logarithm of a rate ratio
# Halving alone reaches PRECISION in about 50 rounds from any start; most pairs need 4 to 8.
ROUNDS = 100


def exposures(drugs: DataFrame, observed: DataFrame, days: int) -> DataFrame:
    """Observed risk and control days of every person and drug, where there are both."""
    spans = drugs.select("person_id", "drug_concept_id", F.date_add(START, 1).alias("start"), F.date_add(START, days).alias("end"))
    risk = chain(spans, ["person_id", "drug_concept_id"], "start", "end", 1).groupBy("person_id", "drug_concept_id", GROUP).agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    shared = F.datediff(F.least("end", "period_end"), F.greatest("start", "period_start")) + 1
    total = observed.groupBy("person_id").agg(F.sum(F.datediff("period_end", "period_start") + 1).alias("observed_days"))
    return risk.join(observed, "person_id").where(shared > 0).groupBy("person_id", "drug_concept_id").agg(F.sum(shared).alias("risk_days")) \
        .join(total, "person_id").withColumn("control_days", F.col("observed_days") - F.col("risk_days")) \
        .where("control_days > 0").drop("observed_days")


def solve_rate_ratios(cases: DataFrame, pairs: DataFrame) -> DataFrame:
    """The log rate ratio of each pair at which expected and seen risk events agree, with its information.

    ``cases`` has rows of PAIR, odds (risk days over control days) and n (events); ``pairs`` has events and
    risk_events, the latter neither 0 nor all. Newton's steps run for all pairs at once. Each keeps the interval that
    must hold the solution, and a step that would leave it halves it instead.
    """
    log_odds = F.log(F.col("risk_events") / (F.col("events") - F.col("risk_events")))
    reach = cases.groupBy(*PAIR).agg(F.log(F.min("odds")).alias("least"), F.log(F.max("odds")).alias("most"),
                                     (F.sum(F.col("n") * F.log("odds")) / F.sum("n")).alias("mean"))
    state = pairs.join(reach, PAIR).select(*PAIR, "risk_events", (log_odds - F.col("most")).alias("low"), (log_odds - F.col("least")).alias("high"),
                                           (log_odds - F.col("mean")).alias("theta"), F.lit(float("inf")).alias("step")).checkpoint()
    chance = F.lit(1) / (1 + F.exp(-F.col("theta")) / F.col("odds"))
    for _ in range(ROUNDS):
        sums = cases.join(state.select(*PAIR, "theta"), PAIR).groupBy(*PAIR).agg(
            F.sum(F.col("n") * chance).alias("expected"), F.sum(F.col("n") * chance * (1 - chance)).alias("information"))
        excess = F.col("expected") - F.col("risk_events")
        newton = F.col("theta") - excess / F.col("information")
        moved = state.drop("information").join(sums, PAIR) \
            .withColumn("low", F.when(excess < 0, F.col("theta")).otherwise(F.col("low"))) \
            .withColumn("high", F.when(excess > 0, F.col("theta")).otherwise(F.col("high")))
        after = F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = moved.select(*PAIR, "risk_events", "low", "high", after.alias("theta"), F.abs(after - F.col("theta")).alias("step"),
                             "information").checkpoint()
        if state.where(F.col("step") > PRECISION * F.greatest(F.lit(1.0), F.abs("theta"))).isEmpty():
            break
    return state.select(*PAIR, "theta", "information")


def self_controlled_drug_risk(drugs: DataFrame, conditions: DataFrame, periods: DataFrame, days: int = 30) -> DataFrame:
    """How much more often a condition is diagnosed 1 to ``days`` days after a drug than at the same persons' other times.

    Persons count with a diagnosis while observed, and with observed days of both kinds. A pair's rate_ratio is the
    conditional maximum likelihood estimate, rate_ratio_lower its lower 95% bound; both are NULL when every diagnosis follows the
    drug. Pairs without a diagnosis after the drug have no row.
    """
    checkpoint_root(drugs.sparkSession)
    observed = merged_periods(periods).drop("source_periods")
    exposed = exposures(drugs, observed, days).checkpoint()
    events = conditions.select("person_id", "condition_concept_id", F.col("condition_start_date").alias("date")).distinct() \
        .join(observed, "person_id").where(F.col("date").between(F.col("period_start"), F.col("period_end"))) \
        .select("person_id", "condition_concept_id", "date").checkpoint()
    # A diagnosis meets only the drug starts of its own and the last stretch of ``days``.
    stretch = lambda date: F.floor(F.unix_date(date) / days)
    starts = drugs.select("person_id", "drug_concept_id", F.col(START).alias("start")).distinct() \
        .withColumn("stretch", F.explode(F.array(stretch("start"), stretch("start") + 1)))
    after = events.withColumn("stretch", stretch("date")).join(starts, ["person_id", "stretch"]) \
        .where(F.datediff("date", "start").between(1, days)).select("person_id", *PAIR, "date").distinct()
    risk = after.join(exposed, ["person_id", "drug_concept_id"], "left_semi").groupBy(*PAIR).agg(F.count("*").alias("risk_events"))
    # Persons with equal odds weigh alike, so they are combined before any pair is solved.
    per_person = events.groupBy("person_id", "condition_concept_id").agg(F.count("*").alias("n"))
    cases = exposed.join(per_person, "person_id").groupBy(*PAIR, (F.col("risk_days") / F.col("control_days")).alias("odds")).agg(
        F.count("*").alias("persons"), F.sum("n").alias("n")).join(risk.select(*PAIR), PAIR, "left_semi").checkpoint()
    pairs = cases.groupBy(*PAIR).agg(F.sum("persons").alias("persons"), F.sum("n").alias("events")).join(risk, PAIR).checkpoint()
    open_pairs = pairs.where("risk_events < events")
    solved = solve_rate_ratios(cases.join(open_pairs.select(*PAIR), PAIR, "left_semi"), open_pairs)
    return pairs.join(solved, PAIR, "left").select(
        *PAIR, "persons", "events", "risk_events", F.exp("theta").alias("rate_ratio"),
        F.exp(F.col("theta") - 1.96 / F.sqrt("information")).alias("rate_ratio_lower"))
