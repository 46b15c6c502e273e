"""Streams, estimates, samples, pair counts, components and the shape of plans."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cdmlake import runs
from cdmlake.analytics import approx, models
from cdmlake.jobs.parted import PartedTable
from cdmlake.operators.components import connected_components
from cdmlake.operators.pairs import pair_counts
from cdmlake.streaming import measurement as S
from tests.conftest import data_dir, rows_of


def _arrivals(spark, folder_name: str, files: int = 4):
    src = spark.read.parquet(f"{data_dir(folder_name)}/tb_measurement.parquet")
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp") + "/incoming"
    tagged = src.withColumn("_k", F.ntile(files).over(Window.orderBy("extracted_at", "measurement_id")))
    return src, folder, tagged


def _deliver(tagged, folder, ks):
    for k in ks:
        tagged.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_stream_load_resumes_from_checkpoint_without_loss_or_repeats(spark):
    src, folder, tagged = _arrivals(spark, "odd")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    target, checkpoint = f"{root}/target", f"{root}/checkpoint"
    _deliver(tagged, folder, [1, 2])
    S.stream_load_measurement(spark, folder, src.schema, target, checkpoint, files_per_batch=1)
    _deliver(tagged, folder, [3, 4])
    out = S.stream_load_measurement(spark, folder, src.schema, target, checkpoint, files_per_batch=1)
    expected = rows_of(runs.conformed_table(spark, data_dir("odd"), "measurement"))
    assert rows_of(out) == expected
    audits = S.batch_audits(spark, target).agg(F.sum("rows_read"), F.sum("rows_kept"), F.sum("rows_dropped")).first()
    audit = [r for r in runs.load_audit(spark, data_dir("odd")).collect() if r.table_name == "measurement"][0]
    assert tuple(audits) == (audit.rows_read, audit.rows_kept, audit.rows_dropped)
    # A further start with nothing new changes nothing.
    again = S.stream_load_measurement(spark, folder, src.schema, target, checkpoint, files_per_batch=1)
    assert rows_of(again) == expected


def test_stream_versions_match_a_batch_computation(spark):
    src, folder, tagged = _arrivals(spark, "odd")
    _deliver(tagged, folder, [4, 2, 3, 1])
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    out = S.stream_measurement_versions(spark, folder, src.schema, f"{root}/t", f"{root}/c", files_per_batch=1)
    from cdmlake.jobs.recovery import conformed_with_extract_time
    rows = conformed_with_extract_time(src)
    expected = rows.groupBy("measurement_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*rows.columns)).alias("versions"),
        F.min("extracted_at"), F.max("extracted_at"))
    assert rows_of(out) == rows_of(expected)


def test_stream_versions_merge_the_folders_of_many_batches(spark):
    # Made-up rows: ten files, each with the same ids, of which some repeat a version and some bring a new one.
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    src = spark.range(200).selectExpr(
        "id % 20 measurement_id", "id % 3 + 1 person_id", "5 measurement_concept_id", "date'2020-01-01' measurement_date",
        "7 measurement_type_concept_id", "if(id % 4 = 0, null, 1) value_as_concept_id", "cast(null as long) visit_occurrence_id",
        "timestamp'2020-02-01' + make_interval(0, 0, 0, int(id % 7)) extracted_at", "id div 20 _k")
    for ks in (range(5), range(5, 10)):
        _deliver(src, f"{root}/incoming", ks)
        out = S.stream_measurement_versions(spark, f"{root}/incoming", src.drop("_k").schema, f"{root}/t", f"{root}/c", files_per_batch=1)
    # The first eight of the ten batches are merged, and no aggregation state is held in memory.
    assert S.covering(0, S.BatchLedger(spark, f"{root}/t").newest()) == [9, 8, 7]
    assert not os.path.exists(f"{root}/c/state")
    rows = S.conformed_with_extract_time(src.drop("_k"))
    assert rows_of(out) == rows_of(rows.groupBy("measurement_id").agg(
        F.count("*").alias("rows"), F.count_distinct(F.struct(*rows.columns)).alias("versions"), F.min("extracted_at"), F.max("extracted_at")))
    assert out.count() == 20


def test_stream_daily_counts_match_a_batch_computation(spark):
    src, folder, tagged = _arrivals(spark, "sf0.001", files=3)
    _deliver(tagged, folder, [3, 1, 2])
    root = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    out = S.stream_daily_measurement_counts(spark, folder, src.schema, f"{root}/t", f"{root}/c", files_per_batch=1)
    m = runs.conformed_table(spark, data_dir("sf0.001"), "measurement")
    expected = m.groupBy("measurement_date", "measurement_concept_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("persons"))
    assert rows_of(out) == rows_of(expected)


def test_daily_counts_stopped_between_their_tables_repeat_nothing(spark, monkeypatch):
    src, folder, tagged = _arrivals(spark, "sf0.001", files=2)
    _deliver(tagged, folder, [1, 2])
    root, replace, calls = tempfile.mkdtemp(prefix="stopped-", dir="/tmp"), PartedTable.replace, []

    def stopping(self, *args):
        calls.append(self.root)
        if len(calls) == 4:
            raise RuntimeError("stopped after adding the batch's rows, before counting them")
        return replace(self, *args)

    monkeypatch.setattr(PartedTable, "replace", stopping)
    with pytest.raises(Exception):
        S.stream_daily_measurement_counts(spark, folder, src.schema, f"{root}/t", f"{root}/c", files_per_batch=1)
    out = S.stream_daily_measurement_counts(spark, folder, src.schema, f"{root}/t", f"{root}/c", files_per_batch=1)
    m = runs.conformed_table(spark, data_dir("sf0.001"), "measurement")
    assert rows_of(out) == rows_of(m.groupBy("measurement_date", "measurement_concept_id").agg(
        F.count("*").alias("rows"), F.countDistinct("person_id").alias("persons")))


def test_watermark_sets_late_rows_aside_and_loses_none(spark):
    src, folder, tagged = _arrivals(spark, "sf0.001", files=3)
    _deliver(tagged, folder, [1, 2, 3])
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    out = S.stream_late_rows_watermark(spark, folder, src.schema, f"{root}/t", f"{root}/c", delay_days=30, files_per_batch=1)
    total = out.agg(F.sum("on_time") + F.sum("set_aside")).first()[0]
    assert total == runs.conformed_table(spark, data_dir("sf0.001"), "measurement").count()


def test_distinct_estimates_within_five_percent(spark):
    m = runs.conformed_table(spark, data_dir("sf0.01"), "measurement")
    est = {r.measurement_concept_id: r for r in approx.approx_distinct_persons_per_concept(m).collect()}
    exact = {r.measurement_concept_id: r for r in m.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("p")).collect()}
    assert set(est) == set(exact)
    for k, r in exact.items():
        assert est[k].rows == r.rows
        assert abs(est[k].persons_estimate - r.p) <= 0.05 * r.p
        if r.p == 1:
            assert est[k].persons_estimate == 1


def test_quantiles_within_rank_error(spark):
    v = runs.conformed_table(spark, data_dir("sf0.01"), "visit_occurrence")
    got = {r.visit_concept_id: r for r in approx.approx_visit_length_quantiles(v).collect()}
    lengths = {}
    for r in v.where("visit_end_date >= visit_start_date").select(
            "visit_concept_id", F.datediff("visit_end_date", "visit_start_date").alias("n")).collect():
        lengths.setdefault(r.visit_concept_id, []).append(r.n)
    for concept, values in lengths.items():
        values.sort()
        n = len(values)
        g = got[concept]
        assert g.visits == n and g.p50 <= g.p90 <= g.p99
        for q, val in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == val]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (concept, q)


def test_frequent_concepts_follow_the_share_rule(spark):
    m = runs.conformed_table(spark, data_dir("sf0.01"), "measurement")
    n = m.count()
    exact = {r.measurement_concept_id: r.c for r in m.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    got = {r.measurement_concept_id: r.rows_estimate for r in approx.approx_top_measurement_concepts(m).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= 0.001 * n


def test_frequent_items_hold_bounds_with_a_tiny_sketch(spark):
    # Skewed made-up stream: item 1 is hot, a long tail follows.
    rng = np.random.default_rng(3)
    values = [1] * 3000 + [2] * 800 + [int(x) for x in rng.integers(3, 400, 6000)]
    df = spark.createDataFrame([(v,) for v in values], "item long").repartition(5)
    got = {r.item: r.rows_estimate for r in approx.frequent_items(df, "item", 0.05, k=50).collect()}
    truth = Counter(values)
    n = len(values)
    for item, c in truth.items():
        if c >= 0.05 * n:
            assert item in got and truth[item] <= got[item] <= truth[item] + n / 51


def test_sample_is_repeatable_and_keeps_whole_persons(spark):
    m = runs.conformed_table(spark, data_dir("sf0.1"), "measurement")
    a = approx.sample_persons(m, 0.01, 42)
    assert rows_of(a) == rows_of(approx.sample_persons(m, 0.01, 42))
    chosen = {r.person_id for r in a.select("person_id").distinct().collect()}
    n = m.select("person_id").distinct().count()
    assert abs(len(chosen) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    whole = m.where(F.col("person_id").isin(list(chosen))).count() if chosen else 0
    assert whole == a.count()


def _brute_pairs(rows, min_together):
    groups = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    counts = Counter()
    for items in groups.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_together}


def test_pair_counts_match_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), int(i)) for g, i in zip(rng.integers(0, 300, 4000), rng.integers(0, 60, 4000))]
    rows += [(999, i) for i in range(60)] * 2          # one group holding every item, twice
    rows += [(None, 1), (5, None), (7, 7), (7, 7)]     # NULLs and repeats
    df = spark.createDataFrame(rows, "g long, i long")
    got = {(r.item_a, r.item_b): r.together for r in pair_counts(df, "g", "i", 3).collect()}
    assert got == _brute_pairs(rows, 3)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 4), (20, 21), (21, 22), (22, 20), (3, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for a, b in edges if a != b for v in (a, b)}
    assert got == expected


def test_care_site_networks_link_only_sites_sharing_three_persons(spark):
    v = runs.conformed_table(spark, data_dir("sf0.01"), "visit_occurrence")
    out = {r.care_site_id: r for r in models.care_site_sharing_components(v).collect()}
    rows = [(r.person_id, r.care_site_id) for r in v.select("person_id", "care_site_id").collect()]
    links = _brute_pairs(rows, 3)
    linked = {x for pair in links for x in pair}
    assert set(out) == linked
    for a, b in links:
        assert out[a].component_id == out[b].component_id
    sizes = Counter(r.component_id for r in out.values())
    for r in out.values():
        assert r.component_size == sizes[r.component_id] and r.component_id <= r.care_site_id


def test_readmission_model_scores_every_stay(spark):
    src = data_dir("sf0.01")
    scored = runs.readmission_risk_model(spark, src)
    stays = runs.conformed_table(spark, src, "visit_occurrence").where(
        "visit_concept_id = 4003 AND visit_end_date >= visit_start_date").select(
        "visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date").distinct().count()
    assert scored.count() == stays
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert {r.split for r in scored.select("split").distinct().collect()} <= {"train", "test"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conforming_prunes_pushes_and_never_shuffles(spark):
    df = runs.conformed_table(spark, data_dir("sf0.01"), "location")
    plan = _plan(df)
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(location_id)]" in plan
    assert "country_source_value" not in plan.split("ReadSchema:")[1]


def test_visits_by_state_broadcasts_the_site_dimension(spark):
    df = runs.visits_by_state(spark, data_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["condition_era", "drug_era", "merge_overlapping_visits", "time_between_visits"])
def test_sweeps_stay_jvm_side(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_readmission_model_ranks_held_out_stays_better_than_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = runs.readmission_risk_model(spark, data_dir("sf0.1"))
    test = scored.where("split = 'test'").selectExpr("cast(readmitted as double) AS label", "risk_score")
    assert test.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(test)
    assert auc > 0.6


def test_case_mix_clusters_cover_every_site_and_repeat(spark):
    src = data_dir("sf0.01")
    a = {r.care_site_id: r for r in runs.care_site_case_mix_clusters(spark, src).collect()}
    b = {r.care_site_id: r.cluster for r in runs.care_site_case_mix_clusters(spark, src).collect()}
    v = runs.conformed_table(spark, src, "visit_occurrence")
    c = runs.conformed_table(spark, src, "condition_occurrence")
    sites_with_records = {r.care_site_id for r in v.where("care_site_id IS NOT NULL").join(
        c.select("visit_occurrence_id").distinct(), "visit_occurrence_id").select("care_site_id").distinct().collect()}
    assert sites_with_records <= set(a)
    assert {k: r.cluster for k, r in a.items()} == b
    assert len({r.cluster for r in a.values()}) <= 4


def test_stream_stopped_between_write_and_commit_repeats_nothing(spark, monkeypatch):
    src, folder, tagged = _arrivals(spark, "sf0.001", files=2)
    _deliver(tagged, folder, [1, 2])
    root = tempfile.mkdtemp(prefix="stopped-", dir="/tmp")
    target, checkpoint = f"{root}/target", f"{root}/checkpoint"
    real_commit = S.BatchLedger.commit
    calls = {"n": 0}

    def failing_commit(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after writing batch data, before its commit")
        return real_commit(self, *args, **kwargs)

    monkeypatch.setattr(S.BatchLedger, "commit", failing_commit)
    with pytest.raises(Exception):
        S.stream_load_measurement(spark, folder, src.schema, target, checkpoint, files_per_batch=1)
    monkeypatch.setattr(S.BatchLedger, "commit", real_commit)
    out = S.stream_load_measurement(spark, folder, src.schema, target, checkpoint, files_per_batch=1)
    assert rows_of(out) == rows_of(runs.conformed_table(spark, data_dir("sf0.001"), "measurement"))
