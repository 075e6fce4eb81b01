"""Registration rollups, filters, versions and profiles against SQL statements of them."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from galeworks.operators import registrants as R
from galeworks.sources.schemas import REGISTRANTS


def _regs(spark, rows):
    base = {f.name: None for f in REGISTRANTS.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], REGISTRANTS)


def test_rollup_edge_cases(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [
        {"id": "a", "disasterNumber": 1, "censusBlockId": "220710017001000", "ppfvl": 100.0,
         "ownRent": "Owner", "tsaEligible": True, "lastRefresh": t},
        {"id": "a", "disasterNumber": 1, "censusBlockId": "220710017001000", "ppfvl": None,
         "ownRent": "Renter", "tsaEligible": False, "lastRefresh": t},
        {"id": None, "disasterNumber": 1, "censusBlockId": "220710017001000", "ppfvl": 50.0,
         "ownRent": None, "tsaEligible": None, "lastRefresh": t},
        {"id": "b", "disasterNumber": 1, "censusBlockId": "220710017001000", "ppfvl": 10.0,
         "ownRent": "owner", "lastRefresh": t},
        # Only null losses: sum 0, mean null.
        {"id": "c", "disasterNumber": 2, "censusBlockId": "01001020100100", "ppfvl": None,
         "lastRefresh": t},
        # A cut block id reaches no tract.
        {"id": "d", "disasterNumber": 2, "censusBlockId": "0100102010", "ppfvl": 5.0, "lastRefresh": t},
        {"id": "e", "disasterNumber": None, "censusBlockId": "220710017001000", "ppfvl": 5.0,
         "lastRefresh": t},
    ]
    out = {(r.tract_geoid, r.disasterNumber): r for r in R.rollup_claims(_regs(spark, rows)).collect()}
    assert set(out) == {("22071001700", 1), ("01001020100", 2)}
    a = out[("22071001700", 1)]
    assert a.applications == 3 and a.ppfvl_sum == 160.0 and a.ppfvl_mean == pytest.approx(160 / 3)
    assert a.tsa_eligible_rate == 0.5
    assert a.owner_rate == 0.25 and a.renter_rate == 0.25
    c = out[("01001020100", 2)]
    assert c.ppfvl_sum == 0.0 and c.ppfvl_mean is None and c.tsa_eligible_rate is None


def test_latest_version_keeps_newest(spark):
    older, newer = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [{"id": "x", "disasterNumber": 1, "ppfvl": 1.0, "lastRefresh": newer},
            {"id": "x", "disasterNumber": 1, "ppfvl": 9.0, "lastRefresh": older},
            {"id": "x", "disasterNumber": 1, "ppfvl": 9.0, "lastRefresh": older},
            {"id": "X", "disasterNumber": 1, "ppfvl": 2.0, "lastRefresh": older}]
    out = {r.id: r.ppfvl for r in R.latest_versions(_regs(spark, rows)).collect()}
    assert out == {"x": 1.0, "X": 2.0}
