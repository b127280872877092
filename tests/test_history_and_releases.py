"""Features from history, decisions that are made once, and results that become current together."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from velocitas.columns import VELOCITY_FEATURES
from velocitas.operators import model as M
from velocitas.operators.requests import features_from_history
from velocitas.plans import features, ingest, monitoring
from velocitas.sources import releases
from velocitas.sources.export import read_card_export_csv
from velocitas.streaming.features import feature_table_by_card_history
from velocitas.streaming.metrics import service_metrics_stream

FEW_ROUNDS = M.BoostingSettings(max_rounds=4, first_fit_rounds=4, patience=2)


def rows(df):
    return sorted(tuple(str(round(v, 6) if isinstance(v, float) else v) for v in r) for r in df.collect())


def arrive(table, folder, order, parts):
    """Write ``table`` as ``parts`` files, in an order that ignores time."""
    placed = table.withColumn("_part", F.pmod(F.xxhash64(F.lit(order), "id"), F.lit(parts)))
    for part in range(parts):
        placed.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [1, 2])
def test_feature_stream_equals_a_batch_build_in_any_order(spark, sf001, tmp_path, order):
    tx = spark.read.parquet(f"{sf001}/transactions_raw.parquet").filter("id % 4 = 0 or card_id in ('1', '2', '3')")
    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    early = F.pmod(F.xxhash64(F.lit(order), F.lit("stop"), "id"), F.lit(2)) == 0
    arrive(tx.filter(early), f"{live}/transactions_raw.parquet", order, 2)
    feature_table_by_card_history(spark, live, work_dir=work, max_files_per_trigger=1)
    # The stream stops here and later goes on with rows from the same period.
    arrive(tx.filter(~early), f"{live}/transactions_raw.parquet", order, 2)
    found = feature_table_by_card_history(spark, live, work_dir=work, max_files_per_trigger=1)
    assert rows(found) == rows(features.build_features(tx))


def test_service_metrics_survive_restarts_late_and_resent_rows(spark, sf001, tmp_path):
    live, work = str(tmp_path / "live"), str(tmp_path / "work")
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("request_log", "transactions_scored")}
    for name, table in tables.items():
        arrive(table.filter("id % 2 = 0"), f"{live}/{name}.parquet", 1, 2)
    service_metrics_stream(spark, live, work_dir=work, max_files_per_trigger=1)
    for name, table in tables.items():
        arrive(table.filter("id % 2 = 1"), f"{live}/{name}.parquet", 1, 1)
    # Requests of the first half are sent again.
    arrive(tables["request_log"].filter("id % 4 = 0"), f"{live}/request_log.parquet", 1, 1)
    found = {(r["metric"], r["label"]): r["value"] for r in service_metrics_stream(spark, live, work_dir=work).collect()}
    for row in monitoring.request_counts(spark, sf001).collect():
        assert found["requests_total", row["endpoint"]] == row["requests"]
    for row in monitoring.latency_histogram(spark, sf001).collect():
        assert found["latency_seconds_bucket", row["le"]] == row["cumulative_count"]
        assert found["latency_seconds_sum", "/score"] == pytest.approx(row["sum_seconds"])
    assert found["last_is_fraud", ""] == monitoring.last_decision(spark, sf001).first()["value"]


def test_request_features_look_back_only(spark):
    # Made-up card history around two requests.
    at = lambda minutes: dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=minutes)
    tx = [(1, at(-600), "a", 10.0), (2, at(-30), "a", 20.0), (3, at(0), "a", 30.0), (4, at(1), "a", 1000.0), (5, at(0), "b", 7.0)]
    tx = spark.createDataFrame(tx, "id long, ts timestamp_ntz, card_id string, amount double")
    requests = [(9, at(0), "a", 40.0), (10, at(5), None, 5.0), (11, at(-60 * 24 * 40), "a", 8.0)]
    requests = spark.createDataFrame(requests, "req_id long, received_at timestamp_ntz, card_id string, amount double")
    requests = requests.withColumn("received_at", F.col("received_at").cast("timestamp"))
    found = {r["req_id"]: [round(r[c], 4) for c in VELOCITY_FEATURES] for r in features_from_history(requests, tx).collect()}
    assert found == {9: [0.0, 3.0, 4.0, 90.0, 100.0, 1.6], 10: [0.0] * 6, 11: [999999.0, 1.0, 1.0, 8.0, 8.0, 1.0]}
    assert features_from_history(requests.limit(0), tx).count() == 0


def test_exports_with_different_headers(spark, tmp_path):
    # Made-up export lines.
    (tmp_path / "a.csv").write_text("Class,amount,V2,V1,time\n0,5,0.2,0.1,60\n1,6,n/a,0.3,61\n2,6,0.1,0.3,61\n")
    (tmp_path / "b with space.csv").write_text("AMOUNT,CLASS\n7,1\n")
    out = str(tmp_path / "out")
    found = {(r["source_file"], r["line_no"]): r for r in ingest.ingest_csv_exports(spark, str(tmp_path / "*.csv"), output=out).collect()}
    assert len(found) == 3
    a, b = found["a.csv", 3], next(r for (name, _), r in found.items() if name != "a.csv")
    assert (a["ts"], a["amount"], a["v1"], a["v2"], a["v3"], a["label"]) == (dt.datetime(2024, 1, 1, 0, 1, 1), 6.0, 0.3, None, 0.0, 1)
    assert (b["ts"], b["amount"], b["label"], b["line_no"]) == (dt.datetime(2024, 1, 1), 7.0, 1, 2)
    report = spark.read.json(releases.current(spark, out)["report"]).first()
    assert (report["n_loaded"], report["n_rejected"], report["fraud_rate"]) == (3, 1, pytest.approx(2 / 3))
    (tmp_path / "c.csv").write_text("Time,Class\n1,0\n")
    with pytest.raises(ValueError):
        read_card_export_csv(spark, str(tmp_path / "*.csv"))
