"""Metrics of the survival model against plain sums over all pairs, and cross-validation against a single split."""

from __future__ import annotations

import math
import random

import pytest

from shipshape import jobs


def _metrics(rows: list[tuple[float, int]]) -> tuple[float, float, float | None]:
    accuracy = sum((z >= 0) == y for z, y in rows) / len(rows)
    loss = sum(math.log1p(math.exp(-z if y else z)) for z, y in rows) / len(rows)
    wins = [(a > b) + (a == b) / 2 for a, y in rows if y for b, x in rows if not x]
    return accuracy, loss, sum(wins) / len(wins) if wins else None


def test_first_fold_is_the_split_of_the_survival_model(spark, sf0001):
    folds = {r["fold"]: r for r in jobs.survival_cross_validation(spark, sf0001).collect()}
    scores = [(math.log(r["probability"] / (1 - r["probability"])), r["Survived"]) for r in jobs.survival_model_scores(spark, sf0001).collect()]
    assert folds.keys() == set(range(5)) and folds[0]["test_rows"] == len(scores) and folds[0]["skipped_rows"] == 0
    assert [folds[0][c] for c in ("accuracy", "log_loss", "auc")] == pytest.approx(_metrics(scores), abs=1e-6)


def test_value_of_features_is_measured_against_the_full_model(spark, sf0001):
    values = {r["left_out"]: r for r in jobs.engineered_feature_value(spark, sf0001).collect()}
    scores = [(math.log(r["probability"] / (1 - r["probability"])), r["Survived"]) for r in jobs.survival_model_scores(spark, sf0001).collect()]
    full = values["(none)"]
    assert len(values) == 8 and {r["test_rows"] for r in values.values()} == {len(scores)}
    assert full["log_loss"] == pytest.approx(_metrics(scores)[1], rel=1e-6) and full["loss_added"] == 0
    assert all(r["loss_added"] == pytest.approx(r["log_loss"] - full["log_loss"]) for r in values.values())
    assert values["Title"]["log_loss"] != full["log_loss"]
