"""Declared schemas of every input table.

Identifiers are strings so leading zeros survive; nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REGISTRANTS = _struct(
    ("id", _S), ("disasterNumber", _L), ("damagedStateAbbreviation", _S), ("damagedZipCode", _S),
    ("ownRent", _S), ("residenceType", _S), ("grossIncome", _D), ("specialNeeds", _B),
    ("tsaEligible", _B), ("repairAssistanceEligible", _B), ("replacementAssistanceEligible", _B),
    ("personalPropertyEligible", _B), ("ppfvl", _D), ("censusBlockId", _S), ("censusYear", _L),
    ("lastRefresh", _TS),
)

DISASTERS = _struct(
    ("disasterNumber", _L), ("storm_name", _S), ("state", _S), ("storm_id", _S),
    ("declarationDate", _TS), ("declarationType", _S), ("focus", _B),
)

DECLARED_AREAS = _struct(
    ("disasterNumber", _L), ("storm_name", _S), ("state", _S), ("fipsStateCode", _S),
    ("fipsCountyCode", _S), ("designatedArea", _S),
)

SVI_PERCENT_COLUMNS = ["EP_POV150", "EP_AGE65", "EP_AGE17", "EP_AFAM", "EP_HISP", "EP_NOVEH",
                       "EP_LIMENG", "EP_MOBILE", "EP_MUNIT", "EP_CROWD"]

SVI_TRACTS = _struct(
    ("FIPS", _S), ("ST", _S), ("ST_ABBR", _S), ("STATE", _S), ("COUNTY", _S), ("LOCATION", _S),
    ("AREA_SQMI", _D), ("E_TOTPOP", _L), ("E_HU", _L),
    *[(c, _D) for c in SVI_PERCENT_COLUMNS], ("RPL_THEMES", _D),
)

ACS_RAW = _struct(("GEO_ID", _S), ("NAME", _S), ("B01003_001E", _S), ("B19013_001E", _S), ("state_fips", _S))

HAZARD_MEASURES = ["max_wind_mph", "total_rainfall_in", "min_distance_km", "pct_floodplain"]

HAZARD = _struct(("tract_geoid", _S), ("disasterNumber", _L), *[(c, _D) for c in HAZARD_MEASURES])

EXPOSURE_PAIRS = _struct(("tract_geoid", _S), ("disasterNumber", _L))

WIND_EXPOSURE = _struct(
    ("tract_geoid", _S), ("storm_id", _S), ("wind_source", _S), ("within_64kt", _B),
    ("distance_km", _D), ("max_wind_experienced_kt", _D), ("duration_in_envelope_hours", _D),
    *[(f"lead_time_cat{i}_hours", _D) for i in range(1, 6)],
)

TRACK_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

POINT = T.StructType([T.StructField("x", _D, True), T.StructField("y", _D, True)])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

TRACT_SHAPES = _struct(
    ("tract_geoid", _S), ("STATEFP", _S), ("COUNTYFP", _S), ("ALAND", _L), ("crs", _S),
    ("geometry", GEOMETRY),
)

TABLES: dict[str, T.StructType] = {
    "registrants": REGISTRANTS,
    "disasters": DISASTERS,
    "declared_areas": DECLARED_AREAS,
    "svi_tracts": SVI_TRACTS,
    "acs_raw": ACS_RAW,
    "hazard": HAZARD,
    "exposure_pairs": EXPOSURE_PAIRS,
    "wind_exposure": WIND_EXPOSURE,
    "track_lines": TRACK_LINES,
    "tract_shapes": TRACT_SHAPES,
}

# Columns each consumer cannot work without; a table missing one is rejected by name.
REQUIRED = {
    "registrants": ["id", "disasterNumber", "damagedStateAbbreviation", "ownRent", "tsaEligible",
                    "ppfvl", "censusBlockId"],
    "disasters": ["disasterNumber", "storm_name"],
    "declared_areas": ["disasterNumber", "fipsStateCode", "fipsCountyCode"],
    "svi_tracts": ["FIPS", "ST", "ST_ABBR", "COUNTY", "E_TOTPOP", "E_HU", "AREA_SQMI", *SVI_PERCENT_COLUMNS],
    "acs_raw": ["GEO_ID", "NAME", "B01003_001E", "B19013_001E", "state_fips"],
    "hazard": ["tract_geoid", "disasterNumber"],
    "exposure_pairs": ["tract_geoid", "disasterNumber"],
    "wind_exposure": ["tract_geoid", "storm_id", "distance_km"],
    "track_lines": ["file_name", "line_no", "line"],
    "tract_shapes": ["tract_geoid", "crs", "geometry"],
}
