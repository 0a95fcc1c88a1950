"""Spatial and interval joins, XML measurements and the Welch test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from crashlens.functions.stats import t_two_sided_p, welch_columns


# A made-up publication for the test: two sites, the second without a speed.
DOC = """<?xml version="1.0"?><d2LogicalModel xmlns="http://datex2.eu/schema/2/2_0"
xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"><payloadPublication xsi:type="MeasuredDataPublication">
<siteMeasurements><measurementSiteReference id="MS1"/><measurementTimeDefault>2023-01-08T20:12:26+01:00</measurementTimeDefault>
<measuredValue index="1"><measuredValue><basicData xsi:type="TrafficFlow"><vehicleFlow><vehicleFlowRate>504</vehicleFlowRate></vehicleFlow></basicData></measuredValue></measuredValue>
<measuredValue index="2"><measuredValue><basicData xsi:type="TrafficSpeed"><averageVehicleSpeed><speed>97.5</speed></averageVehicleSpeed></basicData></measuredValue></measuredValue></siteMeasurements>
<siteMeasurements><measurementSiteReference id="MS2"/>
<measuredValue index="1"><measuredValue><basicData xsi:type="TrafficFlow"><vehicleFlow><vehicleFlowRate>12</vehicleFlowRate></vehicleFlow></basicData></measuredValue></measuredValue></siteMeasurements>
</payloadPublication></d2LogicalModel>"""


def test_student_t_probability():
    assert t_two_sided_p(0.0, 10.0) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986, 10.0) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(1.959963984540, 1e9) == pytest.approx(0.05, abs=1e-6)


def test_welch_columns(spark):
    a, b = [1.0, 2.0, 3.0, 4.0, 9.0], [2.0, 3.5, 5.0, 8.0, 9.5, 11.0]
    df = spark.createDataFrame([(len(a), float(np.mean(a)), float(np.var(a, ddof=1)),
                                 len(b), float(np.mean(b)), float(np.var(b, ddof=1)))],
                               "n1 long, m1 double, v1 double, n2 long, m2 double, v2 double")
    t, dof, p = welch_columns(*[F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2")])
    r = df.select(t.alias("t"), dof.alias("df"), p.alias("p")).first()
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    assert r["t"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(va + vb))
    assert r["df"] == pytest.approx((va + vb) ** 2 / (va ** 2 / 4 + vb ** 2 / 5))
    assert 0 < r["p"] < 1
    one = spark.createDataFrame([(1, 1.0, None, 3, 2.0, 1.0)], "n1 long, m1 double, v1 double, n2 long, m2 double, v2 double")
    t, dof, p = welch_columns(*[F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2")])
    r = one.select(t.alias("t"), p.alias("p")).first()
    assert r["t"] is None and r["p"] is None
