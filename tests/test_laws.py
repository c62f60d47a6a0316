"""Laws the analyses must obey, checked on the small dataset.

Where a result has no SQL statement (models, estimates, JSON), it is checked
against a brute-force computation in NumPy/Python over the same rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from blotter.operators.metrics import roc_auc
from blotter.operators.populations import current_rows, dated_rows
from blotter.plans import classify, curation, distributions, quality
from blotter.sources.curated import IncidentStore
from blotter.sources.tables import INCIDENT_COLUMNS, Tables


def rows(df, *cols):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


# ---------------------------------------------------------------- distributions


def test_shares_sum_to_one(spark, small):
    per_year = distributions.incidents_per_year(spark, small).collect()
    assert sum(r.share for r in per_year) == pytest.approx(1.0)
    assert [r.year for r in per_year] == sorted(r.year for r in per_year)
    dated = dated_rows(Tables(spark, small).incidents(), []).count()
    assert sum(r.incidents for r in per_year) == dated


def test_all_months_agrees_with_one_month(spark, small):
    every = distributions.category_mix_all_months(spark, small).filter("month = 7")
    one = distributions.category_mix_by_month(spark, small, month=7)
    assert_same_rows(rows(every, "category", "incidents", "share"), rows(one))


def test_all_areas_agree_with_one_area(spark, small):
    every = distributions.domestic_split_all_areas(spark, small).filter("area = 25")
    assert_same_rows(rows(every, "domestic", "incidents", "share"),
                     rows(distributions.domestic_split_by_area(spark, small, area=25)))
    every = distributions.theft_mix_all_areas(spark, small).filter("area = 25")
    assert_same_rows(rows(every, "tier", "incidents", "share"),
                     rows(distributions.theft_mix_by_area(spark, small, area=25)))
    every = distributions.location_trend_all_areas(spark, small).filter(
        "area = 25 AND location_category = 'Street'")
    assert_same_rows(rows(every, "year", "incidents", "share"),
                     rows(distributions.location_trend_by_area(spark, small, 25, "Street")))


def test_cube_grand_total(spark, small):
    cube = distributions.incident_count_cube(spark, small)
    dated = dated_rows(Tables(spark, small).incidents(), []).count()
    assert cube.filter("level = 15").first().incidents == dated
    for level in range(16):
        assert cube.filter(F.col("level") == level).agg(F.sum("incidents")).first()[0] == dated


def test_top_locations_ranked_without_gaps(spark, small):
    top = distributions.top_location_descriptions(spark, small).collect()
    by_area = {}
    for r in top:
        by_area.setdefault(r.area, []).append(r)
    for area_rows in by_area.values():
        area_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in area_rows] == list(range(1, len(area_rows) + 1))
        keys = [(-r.incidents, r.location_description) for r in area_rows]
        assert keys == sorted(keys)


# ---------------------------------------------------------------- versions and curation


def test_current_versions_are_idempotent(spark, small):
    feed = Tables(spark, small).incidents()
    once = current_rows(feed)
    twice = current_rows(once.unionByName(feed).repartition(5))
    assert once.count() == feed.select("incident_id").distinct().count()
    assert sorted(rows(once)) == sorted(rows(twice))


def test_incremental_merge_is_order_free_and_repeatable(spark, small, tmp_path):
    feed = Tables(spark, small).incidents()
    cut = F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    store = IncidentStore(spark, str(tmp_path / "store"))
    store.apply(feed.filter(F.col("updated_on") >= cut), "later")  # newer delivery first
    store.apply(feed.filter(F.col("updated_on") < cut), "earlier")
    store.apply(feed.filter(F.col("updated_on") < cut), "earlier")  # re-applied
    assert sorted(rows(store.current())) == sorted(rows(current_rows(feed)))


def test_ingest_keeps_every_row(spark, small):
    feed = Tables(spark, small).incidents()
    ingested = curation.ingest_incident_reports(spark, small)
    assert ingested.count() == feed.count()
    assert ingested.filter(F.col("date_text").isNull() & F.col("event_time").isNotNull()).count() == 0


def test_export_json_round_trip(spark, small):
    exported = {r.incident_id: json.loads(r.json) for r in curation.export_incidents_json(spark, small).collect()}
    current = current_rows(Tables(spark, small).incidents()).collect()
    assert len(exported) == len(current)
    for r in current:
        obj = exported[r.incident_id]
        for c in INCIDENT_COLUMNS:
            v = r[c]
            if v is None:
                assert c not in obj
            elif c == "updated_on":
                assert obj[c].startswith(v.isoformat())
            elif isinstance(v, float) and math.isnan(v):
                assert obj.get(c, "NaN") == "NaN"
            else:
                assert obj[c] == v


def test_quality_summary_shape(spark, small):
    summary = {r.check: (r.failing, r.total) for r in quality.incident_quality_summary(spark, small).collect()}
    assert len(summary) == 9
    total = Tables(spark, small).incidents().count()
    assert {t for _, t in summary.values()} == {total}
    assert summary["duplicate_row"][0] == total - Tables(spark, small).incidents().distinct().count()


def test_population_ordering(spark, small):
    sizes = {r.population: r.rows for r in quality.row_population_counts(spark, small).collect()}
    assert sizes["model_rows"] <= sizes["dated_rows"] <= sizes["current_rows"] <= sizes["feed_rows"]
    assert len(sizes) == 7


# ---------------------------------------------------------------- estimates


def test_distinct_block_estimates(spark, small):
    est = {r.area: r.distinct_blocks for r in quality.approx_distinct_blocks_by_area(spark, small).collect()}
    cur = current_rows(Tables(spark, small).incidents(), ["area", "block"]).filter("area IS NOT NULL AND block IS NOT NULL")
    exact = {r.area: r.n for r in cur.groupBy("area").agg(F.count_distinct("block").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for area, n in exact.items():
        assert abs(est[area] - n) <= (1 if n < 100 else 0.05 * n)


def test_distinct_case_estimates(spark, small):
    est = {r.source_year: (r.rows, r.distinct_cases) for r in quality.approx_distinct_cases_by_year(spark, small).collect()}
    feed = Tables(spark, small).incidents()
    exact = {r.source_year: (r.rows, r.n) for r in feed.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("case_number").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for y, (n_rows, n) in exact.items():
        assert est[y][0] == n_rows
        assert abs(est[y][1] - n) <= (1 if n < 100 else 0.05 * n)


def test_delay_quantiles_rank_tolerance(spark, small):
    from test_functions import python_parse
    out = {r.year: r for r in quality.approx_report_delay_quantiles(spark, small).collect()}
    # Brute force in Python: first version per incident, dated test, delay in hours.
    first = {}
    for r in Tables(spark, small).incidents().collect():
        if r.incident_id not in first or r.updated_on < first[r.incident_id].updated_on:
            first[r.incident_id] = r
    delays = {}
    for r in first.values():
        t = python_parse(r.date_text)
        if t is None or r.area is None or r.primary_type is None or r.arrest is None:
            continue
        delays.setdefault(t.year, []).append((r.updated_on - t).total_seconds() / 3600)
    assert out.keys() == delays.keys()
    for year, values in delays.items():
        values.sort()
        n = len(values)
        assert out[year].rows == n
        for q, got in [(0.5, out[year].p50), (0.9, out[year].p90), (0.99, out[year].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_late_reports_match_brute_force(spark, small):
    from test_functions import python_parse
    first = {}
    for r in Tables(spark, small).incidents().collect():
        if r.incident_id not in first or r.updated_on < first[r.incident_id].updated_on:
            first[r.incident_id] = r
    expected = {}
    for r in first.values():
        t = python_parse(r.date_text)
        if t is None:
            continue
        e = expected.setdefault(t.year, [0, 0, 0])
        e[0] += 1
        e[1] += (r.updated_on - t).total_seconds() > 30 * 86400
        e[2] += (r.updated_on - t).total_seconds() > 365 * 86400
    got = {r.year: [r.incidents, r.late_30d, r.late_365d] for r in quality.late_report_counts(spark, small).collect()}
    assert got == expected


# ---------------------------------------------------------------- classifiers


def test_split_ignores_partitioning(spark, small):
    t = Tables(spark, small)
    a = classify.feature_rows(t).repartition(3).select("incident_id", "is_train")
    b = classify.feature_rows(t).repartition(7, "area").select("incident_id", "is_train")
    assert sorted(rows(a)) == sorted(rows(b))
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.7 < share < 0.9


def test_forest_laws(spark, medium):
    scored = classify.arrest_forest_predictions(spark, medium).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in scored)
    assert all(r.status == int(r.prediction == r.label) for r in scored)
    test_rows = classify.feature_rows(Tables(spark, medium)).filter("NOT is_train").count()
    assert len(scored) == test_rows
    auc = {r.model: r for r in classify.arrest_model_auc(spark, medium).collect()}
    assert auc["forest"].auc >= 0.72
    assert auc["logistic"].auc >= 0.65
    assert auc["forest"].test_rows == test_rows


def test_confusion_counts(spark, small):
    c = {r.metric: r.rows for r in classify.arrest_confusion_counts(spark, small).collect()}
    assert len(c) == 6
    assert c["True Positive"] + c["True Negative"] == c["Correct Predictions"]
    assert c["False Positive"] + c["False Negative"] == c["Wrong Predictions"]
    test = classify.feature_rows(Tables(spark, small)).filter("NOT is_train")
    assert c["Correct Predictions"] + c["Wrong Predictions"] == test.count()
    assert c["True Positive"] + c["False Negative"] == test.filter("arrest").count()


def test_importances(spark, small):
    imp = {r.feature: r.importance for r in classify.forest_feature_importances(spark, small).collect()}
    assert set(imp) == {"area", "month", "category"}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == "category"


def test_exact_auc_matches_brute_force(spark, small):
    scored = classify.baseline_scores(classify.feature_rows(Tables(spark, small))).select(
        "probability", "label").collect()
    s = np.array([r.probability for r in scored])
    y = np.array([r.label for r in scored])
    pos, neg = s[y == 1.0], s[y == 0.0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert roc_auc(classify.baseline_scores(classify.feature_rows(Tables(spark, small)))) == pytest.approx(brute, rel=1e-12)


def test_breakdown_covers_test_rows(spark, small):
    breakdown = classify.arrest_prediction_breakdown(spark, small)
    test = classify.feature_rows(Tables(spark, small)).filter("NOT is_train")
    per_cat = {r.category: r.n for r in breakdown.groupBy("category").agg(F.sum("rows").alias("n")).collect()}
    expected = {r.category: r["count"] for r in test.groupBy("category").count().collect()}
    assert per_cat == expected


# ---------------------------------------------------------------- clustering


def test_deliveries_in_any_order_give_the_current_rows(spark, small, tmp_path):
    feed = Tables(spark, small).incidents()
    cut = F.lit("2012-01-01 00:00:00").cast("timestamp_ntz")
    store = IncidentStore(spark, str(tmp_path / "store"))
    assert store.current().count() == 0
    store.apply(feed.filter(F.col("updated_on") >= cut), "b")
    store.apply(feed.filter(F.col("updated_on") < cut), "a")  # an old delivery arriving late
    assert sorted(rows(store.current())) == sorted(rows(current_rows(feed)))


def test_an_unreadable_delivery_is_an_error(spark, small, tmp_path):
    store = IncidentStore(spark, str(tmp_path / "store"))
    store.apply(Tables(spark, small).incidents(), "a")
    broken = tmp_path / "store" / "delivery=b"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("corrupted on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.current().count()


def test_two_stage_top_k_matches_a_single_ranking(spark):
    from pyspark.sql import Window

    from blotter.operators.ranking import top_k_per_group
    # Made-up counts: one group with many distinct values and many ties, one tiny group.
    rows = [(1, f"v{i:04d}", (i * 7919) % 13) for i in range(3000)] + [(2, "a", 5), (2, "b", 5)]
    df = spark.createDataFrame(rows, "g int, value string, n long")
    order = [F.desc("n"), F.asc("value")]
    got = top_k_per_group(df, ["g"], order, 5, spread=16, bucket_on=["value"])
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 5")
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def rows_of(df):
    return [tuple(r) for r in df.select("g", "value", "n", "rank").collect()]


def test_building_blocks_on_curated_rows(spark, small, tmp_path):
    from blotter.operators.populations import dated_from_current
    store = IncidentStore(spark, str(tmp_path / "curated"))
    store.apply(Tables(spark, small).incidents(), "all")
    got = distributions.per_year(dated_from_current(store.current()))
    assert rows(got) == rows(distributions.incidents_per_year(spark, small))


def test_saved_forest_scores_like_the_fitted_one(spark, small, tmp_path):
    from pyspark.ml import PipelineModel
    features = classify.staged_feature_rows(Tables(spark, small))
    model = classify.fit_forest(features)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    test = features.filter("NOT is_train")
    direct = classify.score(model, test).select("incident_id", "probability", "prediction")
    reloaded = classify.score(PipelineModel.load(path), test).select("incident_id", "probability", "prediction")
    assert sorted(rows(direct)) == sorted(rows(reloaded))
    saved = classify.train_arrest_forest_model(spark, small, output=str(tmp_path / "job"))
    assert saved.count() == test.count()
    assert saved.filter(F.col("probability").isNull()).count() == 0


def test_forest_ranks_about_as_well_as_category_rates(spark, medium):
    features = classify.staged_feature_rows(Tables(spark, medium))
    forest = roc_auc(classify.score(classify.fit_forest(features), features.filter("NOT is_train")))
    assert forest >= roc_auc(classify.baseline_scores(features)) - 0.02


def test_clean_feed_has_an_empty_quarantine(spark, small, tmp_path):
    clean = dated_rows(Tables(spark, small).incidents(), ["incident_id"]).select("incident_id")
    feed = Tables(spark, small).incidents().join(clean, "incident_id").select(*INCIDENT_COLUMNS)
    feed = current_rows(feed)
    assert curation.write_outcomes(feed, str(tmp_path / "routed")).count() == 0
    assert spark.read.parquet(str(tmp_path / "routed")).count() == feed.count()


def test_public_export_survives_the_import(spark, tmp_path):
    # Made up in the form of a public export: American times, doubled quotes, commas, columns in another order.
    (tmp_path / "export.csv").write_text(
        "Case Number,ID,Date,Block,Primary Type,Description,Location Description,Arrest,Domestic,District,"
        "Community Area,Year,Latitude,Longitude,Updated On,Ward\n"
        'AB1,7,01/02/2018 03:04:05 PM,"1 X, ST",THEFT,"OVER ""500"", X",STREET,true,false,1,25,2018,41.5,-87.5,02/10/2018 03:50:01 PM,9\n'
        "AB1,7,01/02/2018 03:04:05 PM,1 X ST,THEFT,OLD,STREET,false,false,1,25,2018,41.5,-87.5,02/09/2018 03:50:01 PM,9\n")
    row = curation.import_incident_csv(spark, str(tmp_path / "export.csv")).collect()
    assert len(row) == 1
    assert (row[0].description, row[0].block, row[0].arrest, str(row[0].updated_on)) == (
        'OVER "500", X', "1 X, ST", True, "2018-02-10 15:50:01")
