"""Index files with different headers, combined by column name. The files are made up for the tests."""

from __future__ import annotations

import os

import pytest

from galeworks.plans import features
from galeworks.sources.readers import read_table


def _write(folder: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    return folder


def test_columns_follow_each_files_own_header(spark, tmp_out):
    folder = _write(tmp_out, {
        "a.csv": 'FIPS,ST_ABBR,COUNTY,E_HU\n1001020100,AL," two\nlines, ""here"" ",12\n1001020100,AL,x,bad\n'.encode(),
        "more/b.csv": "E_HU,COUNTY,GEOID\n7.0,Été,1400000US48001950100\n".encode(),
        "c.csv": b"", "d.csv.gz": b"not compressed at all"})
    with pytest.warns(UserWarning, match="1 unreadable.*d.csv.gz"):
        found = features.combined_index_files(spark, folder).collect()
    rows = sorted(((r["tract_geoid"], r["FIPS"], r["ST_ABBR"], r["COUNTY"], r["E_HU"], os.path.basename(r["source_file"])) for r in found), key=str)
    assert rows == [("01001020100", "1001020100", "AL", ' two\nlines, "here" ', 12, "a.csv"),
                    ("01001020100", "1001020100", "AL", "x", None, "a.csv"),
                    ("48001950100", None, None, "Été", 7, "b.csv")]


def test_folders_without_files_and_files_without_a_key_are_errors(spark, tmp_out):
    with pytest.raises(ValueError, match="no CSV files"):
        features.combined_index_files(spark, _write(tmp_out, {"note.txt": b"x"}))
    with pytest.raises(ValueError, match="none of the key columns"):
        features.combined_index_files(spark, _write(tmp_out, {"e.csv": b"ST_ABBR\nLA\n"}))


def test_both_index_tables_are_written(spark, any_dir, tmp_out):
    rows = read_table(spark, any_dir, "svi_tracts")
    paths = features.write_svi_tables(rows, tmp_out)
    combined, simple = (spark.read.parquet(paths[name]) for name in ("combined", "simple"))
    assert combined.columns == [*rows.columns, "tract_geoid"] and simple.columns == ["tract_geoid", *rows.columns[:20]]
    assert combined.count() == simple.count() > 0
