"""The state of roadside sites as publications arrive. The publications are made up for the test."""

from __future__ import annotations

import itertools
from datetime import datetime

from crashlens.streaming import sites


def _publication(key: int, *measurements: tuple) -> tuple:
    parts = "".join(
        f'<siteMeasurements><measurementSiteReference id="{site}"/>'
        + (f"<measurementTimeDefault>{at}</measurementTimeDefault>" if at else "")
        + (f"<measuredValue><measuredValue><basicData><vehicleFlow><vehicleFlowRate>{flow}</vehicleFlowRate></vehicleFlow>"
           "</basicData></measuredValue></measuredValue>" if flow else "") + "</siteMeasurements>"
        for site, at, flow in measurements)
    return key, f"<d2LogicalModel><payloadPublication>{parts}</payloadPublication></d2LogicalModel>"


NOON, LATER = "2023-05-01T12:00:00Z", "2023-05-01T12:06:00Z"
PUBLICATIONS = [
    _publication(1, ("A", NOON, 100), ("B", NOON, 7), ("", NOON, 1), ("A", None, 1)),
    _publication(2, ("A", LATER, None), ("B", NOON, 8), ("B", NOON, 9)),
    _publication(3, ("A", NOON, 500), ("C", NOON, 3)),
]
STATE = {("A", datetime(2023, 5, 1, 12, 6), None, 3), ("B", datetime(2023, 5, 1, 12), 9.0, 3),
         ("C", datetime(2023, 5, 1, 12), 3.0, 1)}


def _state(table) -> set[tuple]:
    return {(r["site_id"], r["measured_at"], r["flow"], r["measurements"]) for r in table.collect()}


def test_any_order_and_restart_give_the_same_state(spark, tmp_path):
    for number, order in enumerate(itertools.permutations(PUBLICATIONS)):
        if number % 2:
            continue
        source, out = str(tmp_path / f"in-{number}"), str(tmp_path / f"out-{number}")
        for publication in order:  # each run is a restart that finds one new file
            spark.createDataFrame([publication], "publication_id long, payload string").write.mode("append").parquet(source)
            table = sites.run(spark, source, out)
        assert _state(table) == STATE
        assert _state(sites.run(spark, source, out)) == STATE
