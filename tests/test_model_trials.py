"""Calibration, feature importance, double loads and the promotion of cheaper models."""

import datetime as dt

import pytest

from velocitas.operators import model as M
from velocitas.plans.cleaning import mark_double_loads

FEW_ROUNDS = M.BoostingSettings(max_rounds=4, first_fit_rounds=4, patience=2)


def pooled(rows):
    """Probabilities by pooling neighbours that fall: (score, n, frauds) to {score: probability}."""
    blocks = []
    for score, n, frauds in sorted(rows):
        blocks.append([n, frauds, [score]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, frauds, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + frauds, blocks[-1][2] + scores]
    return {score: frauds / n for n, frauds, scores in blocks for score in scores}


def test_double_loads_agree_in_all_but_id(spark):
    at, nan = dt.datetime(2024, 1, 1), float("nan")
    rows = [(5, at, "a", 0.0, nan, None), (2, at, "a", -0.0, nan, None), (9, at, "a", 0.0, nan, None), (3, at, "a", 0.0, None, None), (4, at, "A", 0.0, nan, None), (6, at, "a", 0.0, nan, 0)]
    tx = spark.createDataFrame(rows, "id long, ts timestamp_ntz, card_id string, amount double, v1 double, label int")
    assert dict(mark_double_loads(tx).select("id", "kept_id").collect()) == {2: 2, 5: 2, 9: 2, 3: 3, 4: 4, 6: 6}
