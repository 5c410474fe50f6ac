"""Evaluate the models on held-out data."""

import math
from datetime import date
from random import Random
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from landloom.learning import applications
from landloom.learning.models import load_model
from landloom.learning.place_matcher import learned_place_matcher
from landloom.learning.work_areas import cluster_work_areas
from landloom.sources.datasets import read_table
from tests.support import geometry, matching
from tests.support.compare import assert_rows, group_by_key
from tests.support.tables import make_tables

CUTOFF = date(2023, 1, 1)


def decision_days(permit):
    is_decided = (
        permit.received_date
        and permit.app_decision_date
        and permit.app_decision_date >= permit.received_date
    )
    return (
        (permit.app_decision_date - permit.received_date).days if is_decided else None
    )


def permits_since_cutoff(tables):
    return [
        permit
        for permit in tables.permits
        if permit.received_date and permit.received_date >= CUTOFF
    ]


def test_decision_days_beats_median_baseline_and_saved_model_scores_edge_cases(
    spark, tables, tmp_path
):
    rows = applications.predict_decision_days(
        spark, tables.folder, str(tmp_path)
    ).collect()
    assert_rows(
        [row[:3] for row in rows],
        [
            (permit.permit_id, permit.received_date, decision_days(permit))
            for permit in permits_since_cutoff(tables)
        ],
    )
    baseline_days = median(
        days
        for permit in tables.permits
        if (days := decision_days(permit)) is not None and permit.received_date < CUTOFF
    )
    labelled_rows = [row for row in rows if row.actual_days is not None]
    assert fmean(
        abs(row.predicted_days - row.actual_days) for row in labelled_rows
    ) <= 0.75 * fmean(abs(baseline_days - row.actual_days) for row in labelled_rows)

    edge_case_tables = make_tables(
        tmp_path / "strange",
        permits=[{}, {"authorization_type": "never seen", "harvest_area": -1e300}],
    )
    predictions_df = load_model(spark, str(tmp_path), "decision_days_model").transform(
        read_table(spark, edge_case_tables.folder, "permits")
    )
    assert all(
        0 <= row.predicted_days < math.inf for row in predictions_df.collect() + rows
    )


def test_rejected_applications_get_higher_risk_scores(spark, tables):
    rows = applications.predict_rejection(spark, tables.folder).collect()
    expected = [
        (
            p.permit_id,
            p.received_date,
            p.app_decision_date and p.rejected_date is not None,
        )
        for p in permits_since_cutoff(tables)
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    rejected, accepted = (
        [row.risk for row in rows if row.rejected is outcome]
        for outcome in (True, False)
    )
    assert (np.sign(np.subtract.outer(rejected, accepted)).mean() + 1) / 2 >= 0.7


def test_region_imputation_meets_accuracy_threshold(spark, tables):
    regions = {
        row.region_name.lower(): row.region_name
        for row in matching.layer(tables, "region")
    }
    labels = [
        (
            p.permit_id,
            p.received_date,
            regions.get((p.ats_region_name or "").strip(" ").lower()),
        )
        for p in tables.permits
    ]
    rows = applications.impute_declared_region(spark, tables.folder).collect()
    assert_rows(
        [row[:3] for row in rows],
        [row for row in labels if not (row[1] and row[1] < CUTOFF and row[2])],
    )
    assert {row.predicted_region for row in rows} <= set(regions.values())
    assert (
        fmean(
            row.predicted_region == row.known_region for row in rows if row.known_region
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    "job, answer",
    [(applications.predict_rejection, 0.5), (applications.predict_decision_days, 0)],
)
def test_empty_training_set_yields_constant_prediction(spark, tmp_path, job, answer):
    tables = make_tables(tmp_path, permits=[{"received_date": CUTOFF}] * 2)
    assert [row[-1] for row in job(spark, tables.folder).collect()] == [answer] * 2


def test_models_use_every_category_of_high_cardinality_feature(spark, tmp_path):
    permits = [
        {
            "organization_unit_name": f"office {i}",
            "received_date": date(2020, 1, 1),
            "app_decision_date": date(2020, 1 + i % 2 * 9, 5),
            "rejected_date": CUTOFF if i % 2 else None,
        }
        for i in range(5000)
    ]
    df = read_table(spark, make_tables(tmp_path, permits=permits).folder, "permits")
    trainers = {
        applications.train_rejection: "risk > 0.5",
        applications.train_decision_days: "predicted_days > 99",
    }
    for train, predicate in trainers.items():
        assert (
            train(df)
            .transform(df)
            .where(f"({predicate}) = (rejected_date IS NOT NULL)")
            .count()
            == 5000
        )


def test_work_area_clusters_are_compact_and_converged(spark, tables):
    rows = cluster_work_areas(spark, tables.folder).collect()
    assert_rows(
        [row[:3] for row in rows],
        [
            (row.src_ord, *point)
            for row in tables.harvest_shapes
            if (point := geometry.representative_point(row.geometry))
        ],
    )
    areas = group_by_key(rows, lambda row: row[3:])
    assert sorted(area[0] for area in areas) == list(range(1, 25))
    assert all(
        math.dist(area[1:], np.mean([row[1:3] for row in members], axis=0)) <= 2000
        for area, members in areas.items()
    )
    assert all(
        math.dist(row[1:3], row[4:])
        == min(math.dist(row[1:3], area[1:]) for area in areas)
        for row in rows
    )
    assert (
        fmean(math.dist(row[1:3], row[4:]) ** 2 for row in rows)
        <= 0.06 * np.var([row[1:3] for row in rows], axis=0).sum()
    )


def test_fewer_than_k_distinct_points_become_cluster_centres(spark, tmp_path):
    shapes = [{"src_ord": i, "geometry": f"POINT ({i % 2} -5)"} for i in range(3)]
    areas_df = cluster_work_areas(
        spark, make_tables(tmp_path, harvest_shapes=shapes).folder
    )
    assert_rows(
        areas_df,
        [
            (0, 0.0, -5.0, 1, 0.0, -5.0),
            (1, 1.0, -5.0, 2, 1.0, -5.0),
            (2, 0.0, -5.0, 1, 0.0, -5.0),
        ],
    )


def test_learned_matcher_beats_fixed_threshold_on_held_out_misspellings(
    spark, tables, tmp_path
):
    rng = Random(1)
    names = {place.geographical_name for place in tables.place_names} - {None}
    labels, records = {}, []
    for record in tables.authorizations:
        if (text := record.project_location) in names and rng.random() < 0.4:
            # Inject a synthetic typo.
            labels[record.record_ord], pos = text, rng.randrange(len(text))
            record = record._replace(
                project_location=text[:pos]
                + rng.choice(["", "q", "x"])
                + text[pos + 1 :]
            )
        records.append(record)
    misspelt_tables = make_tables(
        tmp_path,
        authorizations=records,
        place_names=tables.place_names,
        boundaries=tables.boundaries,
    )
    confident_matches = [
        row
        for row in learned_place_matcher(spark, misspelt_tables.folder).collect()
        if row.record_ord in labels and row.probability >= 0.5
    ]
    model_correct = sum(
        row.place_name == labels[row.record_ord] for row in confident_matches
    )

    texts = {
        record.record_ord: record.project_location
        for record in records
        if record.record_ord in labels
    }
    candidates = matching.find_similar_names(set(texts.values()), names, 0.05)
    baseline_correct = sum(
        min(candidates[text], default=(0, None))[1] == labels[key]
        for key, text in texts.items()
    )
    assert model_correct >= 0.9 * len(confident_matches)
    assert model_correct > baseline_correct


def test_learned_matcher_covers_all_records_and_agrees_with_manual_reviews(
    spark, tables
):
    rows = learned_place_matcher(spark, tables.folder).collect()
    assert sorted(row.record_ord for row in rows) == sorted(
        record.record_ord for record in tables.authorizations
    )
    names = {place.src_ord: place.geographical_name for place in tables.place_names}
    reviews = pq.read_table(f"{tables.folder}/place_reviews.parquet").to_pylist()
    labels = {
        review["record_ord"]: names.get(review["place_ord"]) for review in reviews
    }
    confident_matches = [
        row for row in rows if row.probability >= 0.5 and labels.get(row.record_ord)
    ]
    non_spelling_matches = [row for row in confident_matches if row.distance is None]
    assert len(non_spelling_matches) > 0.05 * len(confident_matches)
    assert (
        fmean(row.place_name == labels[row.record_ord] for row in confident_matches)
        > 0.8
    )
    assert (
        fmean(row.place_name == labels[row.record_ord] for row in non_spelling_matches)
        > 0.5
    )
