"""Export typing and rejects; request validation and defaults."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from velocitas.columns import MODEL_FEATURES
from velocitas.operators import ingest as I
from velocitas.operators import requests as R
from velocitas.operators.monitoring import decide_on_scores

EXPORT_COLS = ["source_file", "line_no", *I.EXPORT_COLUMNS]


def _lines(spark, rows):
    """Export lines from (file, line, Time, V1, V2, Amount, Class); other components empty."""
    full = []
    for f, n, t, v1, v2, amount, cls in rows:
        full.append((f, n, t, v1, v2, *[""] * 26, amount, cls))
    return spark.createDataFrame(full, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in EXPORT_COLS))


def test_good_lines_load_in_order(spark):
    lines = _lines(
        spark,
        [
            ("b.csv", 2, "172792.5", "2.0", "1.0", "99.99", "0"),
            ("a.csv", 3, "1.5", " 0.5 ", "", "0.0", "1"),
            ("a.csv", 2, "0", "-1.5", "0.25", "10.0", "0"),
        ],
    )
    rows = {r["id"]: r for r in I.load_transactions(lines).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["ts"] == dt.datetime(2024, 1, 1)
    assert rows[2]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert rows[3]["ts"] == dt.datetime(2024, 1, 2, 23, 59, 52, 500000)
    assert rows[2]["v1"] == 0.5 and rows[2]["v2"] is None and rows[2]["v3"] is None
    assert all(1 <= int(r["card_id"]) <= 5000 for r in rows.values())
    assert sum(r["label"] for r in rows.values()) == 1


def test_reject_reasons_in_order(spark):
    lines = _lines(
        spark,
        [
            ("x", 2, "", "1", "1", "1", "0"),
            ("x", 3, "406:12:33", "1", "1", "abc", "0"),
            ("x", 4, "5", "1", "1", "n/a", "0"),
            ("x", 5, "5", "1", "1", "12,5", "0"),
            ("x", 6, "5", "1", "1", "3", "2"),
            ("x", 7, "5", "#VALUE!", "1", "3", "1"),
            ("x", 8, " 1e2 ", "NaN", "?", "-4", " 1 "),
            ("x", 9, "5", "1", "1", "-0.0", "0"),
        ],
    )
    typed = {r["line_no"]: r["reason"] for r in I.type_export(lines).collect()}
    assert typed == {
        2: "missing_time", 3: "bad_time", 4: "missing_amount", 5: "bad_amount",
        6: "bad_class", 7: "bad_component", 8: "bad_component", 9: None,
    }


def test_missing_required_column_fails_before_writing(spark):
    lines = _lines(spark, [("x", 2, "1", "1", "1", "1", "0")]).drop("Amount")
    with pytest.raises(ValueError):
        I.type_export(lines)


def test_pseudo_card_id_follows_md5(spark):
    ids = [1, 17, 42, 123456789]
    got = {r["id"]: r["c"] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", I.pseudo_card_id(F.col("id")).alias("c")).collect()}
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == str(h % 5000 + 1)


# Made-up request bodies for the test, one per validation rule.
BODIES = {
    1: '{"amount": 0}',
    2: '{"amount": "12.5", "extra": 1}',
    3: '{"amount": 5, "amount_avg_7D": 99}',
    4: '{"amount": 5}',
    5: '{"amount": 5, "tx_count_1h": null}',
    6: '{"amount": 5, "v1": null}',
    7: '{"amount": -0.01}',
    8: "{}",
    9: '{"amount": "abc"}',
    10: '{"amount": 1',
    11: "[1, 2]",
    12: "",
    13: '{"amount": 1, "card_id": 12}',
    14: '{"amount": 1, "v2": "abc"}',
    15: '{"amount": 1, "tx_count_24h": "n/a"}',
    16: '{"amount": null}',
    17: '{"amount": 2, "card_id": "  7 ", "v3": "1.5", "amount_sum_1h": 3}',
    18: '{"amount": 1} trailing',
}

EXPECTED = {
    1: None, 2: None, 3: None, 4: None, 5: None, 6: "null_component", 7: "negative_amount", 8: "missing_amount",
    9: "bad_amount", 10: "malformed", 11: "malformed", 12: "malformed", 13: "bad_card_id", 14: "bad_component",
    15: "bad_feature", 16: "missing_amount", 17: None, 18: "malformed",
}


@pytest.fixture
def validated(spark):
    rows = [(k, dt.datetime(2024, 3, 1), v) for k, v in BODIES.items()]
    df = spark.createDataFrame(rows, "req_id bigint, received_at timestamp, body string")
    return R.validate_requests(df).withColumn("features", R.request_features(R.validate_requests(df)))


def test_request_rules(validated):
    got = {r["req_id"]: r for r in validated.collect()}
    assert {k: r["reject_reason"] for k, r in got.items()} == EXPECTED
    assert got[1]["card_id"] is None and list(got[1]["features"]) == [0.0] * 35
    assert got[2]["amount"] == 12.5
    assert list(got[3]["features"]) == list(got[4]["features"])
    assert got[5]["features"][MODEL_FEATURES.index("tx_count_1h")] == 0.0
    assert got[17]["card_id"] == "  7 "
    f17 = got[17]["features"]
    assert f17[MODEL_FEATURES.index("v3")] == 1.5 and f17[MODEL_FEATURES.index("amount_sum_1h")] == 3.0
    assert got[6]["amount"] is None and got[6]["card_id"] is None


def test_score_at_threshold_is_fraud(spark):
    df = spark.createDataFrame([(1, 0.6, False), (2, 0.5999, True)], "id bigint, score double, is_fraud boolean")
    got = {r["id"]: r for r in decide_on_scores(df, 0.6, "v2").collect()}
    assert got[1]["is_fraud"] and got[1]["changed"]
    assert not got[2]["is_fraud"] and got[2]["changed"]


def test_bodies_are_json_as_written():
    assert json.loads(BODIES[17])["card_id"] == "  7 "


def test_csv_export_lines_are_numbered_in_file_order(spark, tmp_path):
    from velocitas.sources.export import read_card_export_csv

    # Made-up export files for the test; the second has a dirty row.
    header = "Time," + ",".join(f"V{i}" for i in range(1, 29)) + ",Amount,Class"
    rows_a = [f"{t}," + ",".join(["0.5"] * 28) + f",{t * 2}.25,0" for t in range(0, 400)]
    rows_b = ["1.5," + ",".join([""] * 28) + ",n/a,1", "2," + ",".join(["1e-3"] * 28) + ",3,0"]
    (tmp_path / "a.csv").write_text("\n".join([header, *rows_a]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([header, *rows_b]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_card_export_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    a = sorted((r["line_no"], r["Time"]) for r in lines if r["source_file"] == "a.csv")
    assert a == [(t + 2, str(t)) for t in range(400)]
    b = {r["line_no"]: r for r in lines if r["source_file"] == "b.csv"}
    assert sorted(b) == [2, 3] and b[2]["Amount"] == "n/a" and b[3]["V1"] == "1e-3"
