"""The tract and disaster feature table and its attribute inputs.

Claims drive the table: each claims row gains vulnerability, census and hazard
columns through left joins (repeated attribute rows multiply claims rows, as a
plain relational join does), then two coverage marks that never multiply rows.
The whole build is one lazy plan: a single shuffle for the claims rollup, and
lookup tables broadcast only after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeworks.functions.geoid import GULF_STATES, county_of_tract, geo_id_to_tract
from galeworks.operators.joins import mark_join
from galeworks.sources.schemas import HAZARD_MEASURES

# Vulnerability-index percentage columns and the proportion each becomes.
SVI_PROPORTIONS = [
    ("pct_poverty", "EP_POV150"), ("pct_elderly", "EP_AGE65"), ("pct_children", "EP_AGE17"),
    ("pct_no_vehicle", "EP_NOVEH"), ("pct_limited_english", "EP_LIMENG"), ("pct_hispanic", "EP_HISP"),
    ("pct_black", "EP_AFAM"), ("pct_mobile_homes", "EP_MOBILE"), ("pct_multi_unit", "EP_MUNIT"),
    ("pct_crowded_housing", "EP_CROWD"),
]

# Context columns copied from the index as stored.
SVI_CONTEXT = [("svi_total_population", "E_TOTPOP"), ("housing_units", "E_HU"),
               ("area_sq_mi", "AREA_SQMI"), ("county_name", "COUNTY"), ("state_abbr", "ST_ABBR"),
               ("state_fips", "ST")]

FEATURE_COLUMNS = [
    "tract_geoid", "disasterNumber", "fema_claims_total", "fema_claims_total_log1p", "fema_claims_pc",
    "applications", "fema_claims_mean", "declaration", "tsa_eligible_rate", "owner_rate", "renter_rate",
    "acs_total_population", "svi_total_population", "population_for_pc", "median_household_income",
    "pct_poverty", "pct_elderly", "pct_children", "pct_black", "pct_hispanic", "pct_no_vehicle",
    "pct_limited_english", "housing_units", "pct_mobile_homes", "pct_multi_unit", "pct_crowded_housing",
    "max_wind_mph", "total_rainfall_in", "min_distance_km", "pct_floodplain",
    "in_fema_decl", "in_noaa_exposure", "coverage_label",
    "state_abbr", "county_name", "acs_state_fips", "state_fips", "area_sq_mi",
]

COVERAGE_COLUMNS = ["in_fema_decl", "in_noaa_exposure", "coverage_label"]

BASIC_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c not in COVERAGE_COLUMNS]

# Columns that identify a row, carry the target or only describe geography;
# everything else in the feature table is a training feature.
NON_FEATURE_COLUMNS = ["tract_geoid", "disasterNumber", "fema_claims_total", "fema_claims_total_log1p",
                       "fema_claims_pc", "population_for_pc", "coverage_label", "state_abbr",
                       "county_name", "acs_state_fips", "state_fips"]

TRAINING_FEATURES = [c for c in FEATURE_COLUMNS if c not in NON_FEATURE_COLUMNS]

# Features computed from the same losses as the target.
TARGET_DERIVED_FEATURES = ["fema_claims_mean", "applications"]


def svi_features(svi: DataFrame, states: list[str] = GULF_STATES) -> DataFrame:
    """Gulf-state tracts with ten proportions (percent / 100) and six context columns.

    ``tract_geoid`` is ``FIPS`` as stored. Source missing codes stay numbers, so
    -999 becomes -9.99; repeated rows stay.
    """
    rows = svi.where(F.col("ST_ABBR").isin(states))
    return rows.select(
        F.col("FIPS").alias("tract_geoid"),
        *[(F.col(src) / 100.0).alias(dst) for dst, src in SVI_PROPORTIONS],
        *[F.col(src).alias(dst) for dst, src in SVI_CONTEXT])


def clean_acs(acs_raw: DataFrame) -> DataFrame:
    """Census rows with the tract id and numeric population and income.

    Text that is not a number becomes NULL; source missing codes stay numbers.
    """
    return acs_raw.select(
        geo_id_to_tract(F.col("GEO_ID")).alias("tract_geoid"), "NAME", "state_fips",
        F.col("B01003_001E").try_cast("double").alias("total_population"),
        F.col("B19013_001E").try_cast("double").alias("median_household_income"))


def claim_outcomes(claims: DataFrame) -> DataFrame:
    """Claims as modelling outcomes: total, mean and count filled with 0; rates kept."""
    return claims.select(
        "tract_geoid", "disasterNumber",
        F.coalesce(F.col("ppfvl_sum"), F.lit(0.0)).alias("fema_claims_total"),
        F.coalesce(F.col("ppfvl_mean"), F.lit(0.0)).alias("fema_claims_mean"),
        F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
        "tsa_eligible_rate", "owner_rate", "renter_rate")


def declared_county_keys(declared_areas: DataFrame) -> DataFrame:
    """Distinct (disasterNumber, county FIPS) pairs named by the declarations."""
    return declared_areas.select(
        "disasterNumber",
        F.concat(F.col("fipsStateCode"), F.col("fipsCountyCode")).alias("county_fips")).distinct()


def coverage_label(decl: str = "in_fema_decl", expo: str = "in_noaa_exposure"):
    d, e = F.col(decl) == 1, F.col(expo) == 1
    return (F.when(d & e, "both").when(d, "fema_only").when(e, "noaa_only").otherwise("none"))


def assemble_features(claims: DataFrame, svi_feat: DataFrame, acs: DataFrame, hazard: DataFrame,
                      declared_keys: DataFrame, exposure_keys: DataFrame) -> DataFrame:
    """Join claims to their attributes and derive the 38 feature columns.

    ``declared_keys`` holds (disasterNumber, county_fips); ``exposure_keys`` holds
    (tract_geoid, disasterNumber).
    """
    outcomes = claim_outcomes(claims)
    acs_cols = acs.select("tract_geoid",
                          F.col("total_population").alias("acs_total_population"),
                          "median_household_income",
                          F.col("state_fips").alias("acs_state_fips"))
    hz = hazard.select("tract_geoid", "disasterNumber", *HAZARD_MEASURES)
    df = (outcomes
          .join(svi_feat, "tract_geoid", "left")
          .join(acs_cols, "tract_geoid", "left")
          .join(hz, ["tract_geoid", "disasterNumber"], "left"))
    df = mark_join(df, declared_keys,
                   [(F.col("disasterNumber"), "disasterNumber"),
                    (county_of_tract(F.col("tract_geoid")), "county_fips")], "in_fema_decl")
    df = mark_join(df, exposure_keys,
                   [(F.col("tract_geoid"), "tract_geoid"), (F.col("disasterNumber"), "disasterNumber")],
                   "in_noaa_exposure")
    total = F.col("fema_claims_total")
    pop = F.coalesce(F.col("acs_total_population"), F.col("svi_total_population").cast("double"))
    df = df.select(
        "*",
        F.log1p(F.when(total < 0, F.lit(0.0)).otherwise(total)).alias("fema_claims_total_log1p"),
        F.col("disasterNumber").isNotNull().cast("long").alias("declaration"),
        pop.alias("population_for_pc"),
        coverage_label().alias("coverage_label"))
    df = df.withColumn("fema_claims_pc",
                       F.when(F.col("population_for_pc") > 0, total / F.col("population_for_pc")))
    return df.select(*FEATURE_COLUMNS)


def empty_coverage(spark, kind: str) -> DataFrame:
    """An empty key table for a missing coverage input (all flags become 0)."""
    if kind == "declared":
        return spark.createDataFrame([], "disasterNumber bigint, county_fips string")
    return spark.createDataFrame([], "tract_geoid string, disasterNumber bigint")
