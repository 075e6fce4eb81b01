"""Column expressions that derive census tract ids.

A tract id is 11 characters: state (2), county (3), tract (6). All functions
keep NULL as NULL and never strip or invent characters except where stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GULF_STATES = ["AL", "FL", "LA", "MS", "TX"]

# Postal code to state FIPS code for the states the storm data covers.
STATE_FIPS = {"AL": "01", "FL": "12", "LA": "22", "MS": "28", "TX": "48", "GA": "13"}


def block_to_tract(block: Column) -> Column:
    """First 11 characters of a census block id; NULL when null or shorter than 11."""
    return F.when(F.length(block) >= 11, F.substring(block, 1, 11))


def geo_id_to_tract(geo_id: Column) -> Column:
    """Last 11 characters of a census ``GEO_ID`` such as ``1400000US22071001700``."""
    return F.right(geo_id, F.lit(11))


def normalize_geoid(value: Column) -> Column:
    """Last 11 characters, then left-padded with zeros to 11.

    Restores the leading zero that numeric round trips strip from Alabama ids.
    ``right`` comes first because ``lpad`` alone keeps the first 11 characters.
    """
    return F.lpad(F.right(value, F.lit(11)), 11, "0")


def county_of_tract(tract: Column) -> Column:
    """State and county FIPS prefix (5 characters) of a tract id."""
    return F.substring(tract, 1, 5)


def state_code_to_fips(state: Column) -> Column:
    """Map a postal state code to its FIPS code; unknown codes give NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in STATE_FIPS.items() for x in kv])
    return F.try_element_at(mapping, state)
