"""Learning from conformed records: readmission risk, care-site case mix, sharing networks.

Features are built with DataFrame aggregations and windows over a person's
records counted per day (so a person with many records still contributes one
row per calendar day); models are Spark ML estimators trained on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.operators.components import connected_components
from cdmlake.operators.pairs import pair_counts
from cdmlake.session import checkpoint_root

INPATIENT = 4003

RISK_FEATURES = ["age", "length_of_stay", "prior_visits", "prior_inpatient", "prior_conditions",
                 "prior_drugs", "prior_measurements"]


def inpatient_stays_with_outcome(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Distinct inpatient stays with ``readmitted``: another stay starts within the window after it ends."""
    stays = visits.where((F.col("visit_concept_id") == INPATIENT)
                         & (F.col("visit_end_date") >= F.col("visit_start_date"))).select(
        "visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date").distinct()
    starts = stays.select("person_id", F.col("visit_start_date").alias("day"), F.lit(0).alias("is_end"))
    ends = stays.select("person_id", F.col("visit_end_date").alias("day"), F.lit(1).alias("is_end"))
    w = Window.partitionBy("person_id").orderBy(F.col("day").desc(), F.col("is_end").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    flags = starts.unionByName(ends).distinct().withColumn(
        "next_start", F.min(F.when(F.col("is_end") == 0, F.col("day"))).over(w)
    ).where("is_end = 1").select(
        "person_id", F.col("day").alias("visit_end_date"),
        (F.col("next_start").isNotNull()
         & (F.datediff("next_start", "visit_end_date") <= window_days)).cast("double").alias("readmitted"))
    return stays.join(flags, ["person_id", "visit_end_date"])


def stay_features(stays: DataFrame, person: DataFrame, visits: DataFrame, conditions: DataFrame,
                  drugs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per stay: age, length of stay, and counts of the person's records on earlier days."""
    def per_day(df, date_col, name, cond=None):
        src = df if cond is None else df.where(cond)
        return src.groupBy("person_id", F.col(date_col).alias("day")).agg(F.count(F.lit(1)).alias(name))

    kinds = ["prior_visits", "prior_inpatient", "prior_conditions", "prior_drugs", "prior_measurements"]
    parts = [
        per_day(visits, "visit_start_date", "prior_visits"),
        per_day(visits, "visit_start_date", "prior_inpatient", F.col("visit_concept_id") == INPATIENT),
        per_day(conditions, "condition_start_date", "prior_conditions"),
        per_day(drugs, "drug_exposure_start_date", "prior_drugs"),
        per_day(measurements, "measurement_date", "prior_measurements"),
    ]
    daily = None
    for p, k in zip(parts, kinds):
        filled = p.select("person_id", "day", *[(F.col(k) if x == k else F.lit(0).cast("bigint")).alias(x)
                                                for x in kinds])
        daily = filled if daily is None else daily.unionByName(filled)
    daily = daily.groupBy("person_id", "day").agg(*[F.sum(k).alias(k) for k in kinds])
    stay_days = stays.select("person_id", F.col("visit_start_date").alias("day")).distinct()
    marked = daily.withColumn("is_stay", F.lit(False)).unionByName(
        stay_days.select("person_id", "day", *[F.lit(0).cast("bigint").alias(k) for k in kinds],
                         F.lit(True).alias("is_stay")))
    # Strictly earlier days: a range frame over the day number ending one day back.
    w = Window.partitionBy("person_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    prior = marked.select("person_id", "day", "is_stay",
                          *[F.coalesce(F.sum(k).over(w), F.lit(0)).cast("double").alias(k) for k in kinds]) \
        .where("is_stay").drop("is_stay").withColumnRenamed("day", "visit_start_date")
    birth = person.groupBy("person_id").agg(F.min("year_of_birth").alias("birth_year"))
    out = stays.join(prior, ["person_id", "visit_start_date"], "left").join(birth, "person_id", "left")
    return out.select(
        "*",
        F.coalesce(F.year("visit_start_date") - F.col("birth_year"), F.lit(-1)).cast("double").alias("age"),
        F.datediff("visit_end_date", "visit_start_date").cast("double").alias("length_of_stay"),
    ).fillna(0.0, subset=kinds)


def readmission_risk_model(person: DataFrame, visits: DataFrame, conditions: DataFrame, drugs: DataFrame,
                           measurements: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a logistic model of 30-day readmission and score every inpatient stay.

    Persons are split into training and test sets by a hash of their id, so no
    person's stays straddle the split. Returns per stay: visit_occurrence_id,
    person_id, visit_end_date, split ('train' or 'test'), readmitted (0/1)
    and risk_score (the model's probability of readmission).
    """
    stays = inpatient_stays_with_outcome(visits)
    feats = stay_features(stays, person, visits, conditions, drugs, measurements)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("person_id")), F.lit(1000)) / 1000.0
    checkpoint_root(visits.sparkSession)
    # The optimizer passes over the training rows many times; a reliable
    # checkpoint computes the features once and cuts their lineage.
    data = feats.withColumn("split", F.when(bucket < test_share, "test").otherwise("train")).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="readmitted", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(data.where("split = 'train'"))
    scaler, lr = fitted.stages[1], fitted.stages[2]
    # Score with plain column arithmetic from the fitted weights: the logistic
    # of the scaled linear margin. It runs inside whole-stage code generation,
    # with no model object shipped to the tasks.
    margin = F.lit(float(lr.intercept))
    for name, w, sd in zip(RISK_FEATURES, lr.coefficients.toArray(), scaler.std.toArray()):
        if sd > 0 and w != 0:
            margin = margin + F.lit(float(w / sd)) * F.col(name)
    return data.select("visit_occurrence_id", "person_id", "visit_end_date", "split",
                       F.col("readmitted").cast("int").alias("readmitted"),
                       (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("risk_score"))


def care_site_case_mix(visits: DataFrame, conditions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per care site, the share of each condition and drug concept among records of its visits.

    Records reach a care site through their visit id. Returns care_site_id,
    feature (a concept tagged by domain) and share.
    """
    site_of_visit = visits.where(F.col("care_site_id").isNotNull()).select(
        "visit_occurrence_id", "care_site_id").distinct()
    recs = conditions.select("visit_occurrence_id", F.concat(F.lit("c"), F.col("condition_concept_id")).alias(
        "feature")).unionByName(
        drugs.select("visit_occurrence_id", F.concat(F.lit("d"), F.col("drug_concept_id")).alias("feature")))
    per_visit = recs.where(F.col("visit_occurrence_id").isNotNull()).groupBy("visit_occurrence_id", "feature") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_site = per_visit.join(site_of_visit, "visit_occurrence_id").groupBy("care_site_id", "feature") \
        .agg(F.sum("n").alias("n"))
    return per_site.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("care_site_id"))) \
        .select("care_site_id", "feature", "share", "n")


def care_site_case_mix_clusters(visits: DataFrame, conditions: DataFrame, drugs: DataFrame,
                                k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster care sites by their case mix with k-means.

    Each site becomes a vector of concept shares over the feature vocabulary
    (the distinct condition and drug concepts seen at any site, which bounds
    its length). Returns care_site_id, cluster, records (condition and drug
    records seen at the site) and features (distinct concepts).
    """
    mix = care_site_case_mix(visits, conditions, drugs)
    vocab = mix.select("feature").distinct().withColumn(
        "idx", (F.row_number().over(Window.orderBy("feature")) - 1).cast("int"))
    size = vocab.select(F.count(F.lit(1))).first()[0]
    indexed = mix.join(F.broadcast(vocab), "feature")
    per_site = indexed.groupBy("care_site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "share"))).alias("m"),
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("features"))
    dense = per_site.withColumn("features_vec", array_to_vector(F.transform(
        F.sequence(F.lit(0), F.lit(max(size, 1) - 1)),
        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))))
    checkpoint_root(visits.sparkSession)
    # One row per care site; checkpointed so k-means iterations reuse it.
    dense = dense.select("care_site_id", "records", "features", "features_vec").checkpoint()
    n_sites = dense.count()
    model = KMeans(k=max(1, min(k, n_sites)), seed=seed, featuresCol="features_vec",
                   predictionCol="cluster").fit(dense)
    return model.transform(dense).select("care_site_id", F.col("cluster").cast("int").alias("cluster"),
                                         F.col("records").cast("bigint").alias("records"),
                                         F.col("features").cast("bigint").alias("features"))


def care_site_sharing_components(visits: DataFrame, min_shared_persons: int = 3) -> DataFrame:
    """Networks of care sites that share patients.

    Two sites are linked when at least ``min_shared_persons`` persons visited
    both; returns each linked site with its component (smallest site id in it)
    and the component's size.
    """
    links = pair_counts(visits.where(F.col("care_site_id").isNotNull()), "person_id", "care_site_id",
                        min_shared_persons)
    comps = connected_components(links, "item_a", "item_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").cast("int").alias("care_site_id"), F.col("component").cast("int").alias("component_id"),
        "component_size")
