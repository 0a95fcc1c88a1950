"""Request validation and features, histogram quantiles, trailing windows and alert states."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from crashlens.streaming import requests as metrics

# A made-up scoring request for the tests.
GOOD = {"moment": "2026-11-14T18:40:00", "departement": "2B", "agglomeration": False,
        "flag_2roues_motorise": True, "flag_poids_lourd": True, "flag_velo_edp": False,
        "flag_pieton": False, "intersection": 3, "categorie_route": 2, "regime_circulation": 3,
        "nb_voies": 4, "voie_reservee": 1, "profil_route": 2, "trace_plan": 3, "vitesse_max": 80,
        "infrastructure": 5, "situation": 3, "luminosite": 5, "meteo": 2, "etat_surface": 2,
        "type_collision": 2, "nb_vehicules": 3}


def _landing(spark, folder, numbers, day):
    rows = [(n, dt.datetime(2026, 11, day), "POST", metrics.SCORING_ENDPOINT, json.dumps(GOOD) if n % 4 else "{")
            for n in numbers]
    spark.createDataFrame(rows, "request_id long, received_at timestamp, method string, endpoint string, body string"
                          ).coalesce(1).write.mode("append").parquet(folder)


def test_quantile_estimate_lies_in_the_bucket_of_the_rank(spark):
    rng = np.random.default_rng(1)
    lat = rng.lognormal(-3.5, 1.0, 300)
    edges = metrics.LATENCY_EDGES
    t0 = dt.datetime(2026, 11, 1, 0, 0, 1)    # every request falls in the minute (00:00, 00:01]
    rows = [(i, t0 + dt.timedelta(seconds=int(i % 59)), "/v1/predict-severity", "serving-1", 200,
             float(x * 1000)) for i, x in enumerate(lat)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, endpoint string, "
                                     "instance string, status int, latency_ms double")
    view = metrics.latency_view(metrics.minute_counts(df)).where("requests > 0").collect()
    assert view
    for r in view:
        n = r["requests"]
        assert n == 300
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            x = np.sort(lat)[int(np.ceil(q * n)) - 1]
            i = next((k for k, e in enumerate(edges) if x <= e), len(edges))
            lo = 0.0 if i == 0 else edges[i - 1]
            hi = edges[i] if i < len(edges) else edges[-1]
            assert lo - 1e-12 <= r[col] <= hi + 1e-12


def test_alert_states_need_the_holding_period(spark):
    base = dt.datetime(2026, 11, 1, 0, 0, 0)
    # errors every minute for 7 minutes, then quiet success
    rows = []
    rid = 0
    for m in range(12):
        rid += 1
        status = 500 if 1 <= m <= 7 else 200
        rows.append((rid, base + dt.timedelta(minutes=m, seconds=10), "/v1/predict-severity",
                     "serving-1", status, 10.0))
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, endpoint string, "
                                     "instance string, status int, latency_ms double")
    counts = metrics.minute_counts(df)
    states = metrics.alert_states(metrics.latency_view(counts), metrics.error_view(counts), counts)
    err = {r["t"]: r["state"] for r in states.where("rule = 'error_rate'").collect()}
    seq = [err[t] for t in sorted(err)]
    assert seq[0] == "Normal"
    assert "Pending" in seq and "Firing" in seq
    first_firing = seq.index("Firing")
    assert all(s == "Pending" for s in seq[first_firing - 5:first_firing])
    down = states.where("rule = 'instance_down' AND series = 'serving-2'").select("state").distinct().collect()
    assert {r[0] for r in down} <= {"Pending", "Firing"}


def test_latency_rule_has_no_data_before_the_first_scoring_request(spark):
    base = dt.datetime(2026, 11, 1, 0, 0, 0)
    rows = [(1, base + dt.timedelta(seconds=10), "/health", "serving-1", 200, 5.0),
            (2, base + dt.timedelta(minutes=3, seconds=10), "/v1/predict-severity", "serving-1", 200, 5.0)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, endpoint string, "
                                     "instance string, status int, latency_ms double")
    counts = metrics.minute_counts(df)
    states = metrics.alert_states(metrics.latency_view(counts), metrics.error_view(counts), counts)
    found = [r["state"] for r in states.where("rule = 'latency_p95'").orderBy("t").collect()]
    assert found == ["NoData"] * 3 + ["Normal"]
