"""Inputs at the edge of the rules. All requests, rows and export lines are made up for the test."""

import pytest

from velocitas.operators.evaluation import roc_auc_binned
from velocitas.operators.model import best_round
from velocitas.operators.requests import validate_requests
from velocitas.sources.export import read_card_export_csv


def test_body_must_be_one_json_object(spark):
    bodies = {
        '{"amount": 5}\n': True,
        '{"amount": 5}\t ': True,
        '{"amount": 4, "amount": 5}': True,
        '{"amount": 5}}': False,
        '{"amount": 5} {"b": 2}': False,
        '{"amount": 5}, "b": {}': False,
        '[{"amount": 5}]': False,
        "": False,
    }
    requests = spark.createDataFrame(list(enumerate(bodies)), "req_id long, body string")
    got = {r.req_id: (r.accepted, r.reject_reason, r.amount) for r in validate_requests(requests).collect()}
    assert got == {i: (True, None, 5.0) if good else (False, "malformed", None) for i, good in enumerate(bodies.values())}


def test_stops_at_first_plateau():
    auc = lambda r: 0.9 if r >= 90 else 0.8 if r >= 10 else 0.5 + r / 100
    rows = [{"round": r, "validation_auc": auc(r)} for r in range(1, 121)]
    assert best_round(rows, 50) == (10, 0.8)
    assert best_round(rows, 100) == (90, 0.9)


def test_binned_auc_of_no_rows_is_null(spark):
    row = roc_auc_binned(spark.createDataFrame([], "y int, s double")).first()
    assert (row.n_pos, row.n_neg, row.roc_auc) == (0, 0, None)


def test_export_columns_are_found_by_name(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("class,Amount,v2,TIME\n1,9.5,0.25,60\n")
    row = read_card_export_csv(spark, str(good)).first()
    assert (row.line_no, row.Time, row.Amount, row.Class, row.V1, row.V2) == (2, "60", "9.5", "1", "0.0", "0.25")
    for name, header in (("absent", "Time,V1,Amount"), ("twice", "Time,Amount,amount,Class")):
        bad = tmp_path / f"{name}.csv"
        bad.write_text(header + "\n1,2,3,0\n")
        with pytest.raises(ValueError):
            read_card_export_csv(spark, str(bad))
