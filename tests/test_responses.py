"""Saved service responses, staged as small made-up files."""

from __future__ import annotations

import json

import pytest

from galeworks.sources import responses


def test_registrant_pages_keep_listed_gulf_records(spark, tmp_path):
    record = {"id": "007", "disasterNumber": 1, "damagedStateAbbreviation": "LA", "ownRent": 'a "b"\nñ', "ppfvl": 2.5}
    pages = [[record, record, record | {"disasterNumber": 9}], [record | {"damagedStateAbbreviation": "GA", "ppfvl": None}], []]
    for i, page in enumerate(pages):
        (tmp_path / f"{i}.json").write_text(json.dumps({responses.PAGE_FIELD: page}, indent=1))
    disasters = spark.createDataFrame([(1, "A"), (1, "B")], "disasterNumber long, storm_name string")
    found = responses.read_registrant_pages(spark, str(tmp_path), disasters)
    assert found.columns == responses.PAGE_RECORD.names
    assert [(r["id"], r["ownRent"], r["ppfvl"], r["censusYear"]) for r in found.collect()] == [("007", 'a "b"\nñ', 2.5, None)] * 2
    (tmp_path / "broken.json").write_text('{"cut": [')
    with pytest.raises(Exception):
        responses.read_registrant_pages(spark, str(tmp_path), disasters).collect()


def test_census_matrices_follow_their_own_headers(spark, tmp_path):
    names = responses.CENSUS_COLUMNS
    (tmp_path / "01.json").write_text(json.dumps([names, ["0100", "x", None, ""]]))
    (tmp_path / "22.json").write_text(json.dumps([names[::-1], ["-666666666", "0", "y", "0200"]] ))
    (tmp_path / "48.json").write_text(json.dumps([names]))
    found = responses.combine_census_matrices(spark, str(tmp_path / "*.json"), str(tmp_path / "out"))
    expected = [("0100", "x", None, "", "01"), ("0200", "y", "0", "-666666666", "22")]
    assert sorted(map(tuple, found.collect())) == expected
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 2
