"""Jobs that build the tract and disaster feature table and its inputs.

``feature_table`` is the flagship: one row per tract and disaster of the Gulf
claims, with outcomes, vulnerability, census, hazard and coverage columns.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeworks.functions.geoid import GULF_STATES, normalize_geoid
from galeworks.operators import features as FE
from galeworks.operators import registrants as R
from galeworks.plans.claims import GULF_CLAIMS_CTE
from galeworks.session import new_work_dir
from galeworks.sources import schemas
from galeworks.sources.readers import read_csv_directory, read_optional_table, read_table, table_path, typed_text
from galeworks.sources.writers import write_csv, write_parquet

# ---------------------------------------------------------------------------
# SQL statements of the same results.

SVI_FEATURES_SQL = """
SELECT FIPS AS tract_geoid,
       EP_POV150 / 100.0 AS pct_poverty, EP_AGE65 / 100.0 AS pct_elderly,
       EP_AGE17 / 100.0 AS pct_children, EP_NOVEH / 100.0 AS pct_no_vehicle,
       EP_LIMENG / 100.0 AS pct_limited_english, EP_HISP / 100.0 AS pct_hispanic,
       EP_AFAM / 100.0 AS pct_black, EP_MOBILE / 100.0 AS pct_mobile_homes,
       EP_MUNIT / 100.0 AS pct_multi_unit, EP_CROWD / 100.0 AS pct_crowded_housing,
       E_TOTPOP AS svi_total_population, E_HU AS housing_units, AREA_SQMI AS area_sq_mi,
       COUNTY AS county_name, ST_ABBR AS state_abbr, ST AS state_fips
FROM svi_tracts WHERE ST_ABBR IN ('AL', 'FL', 'LA', 'MS', 'TX')
"""

CLEAN_ACS_SQL = """
SELECT right(GEO_ID, 11) AS tract_geoid, NAME, state_fips,
       TRY_CAST(B01003_001E AS DOUBLE) AS total_population,
       TRY_CAST(B19013_001E AS DOUBLE) AS median_household_income
FROM acs_raw
"""

CLAIM_OUTCOMES_SQL = f"""
WITH {GULF_CLAIMS_CTE}
SELECT tract_geoid, disasterNumber, coalesce(ppfvl_sum, 0) AS fema_claims_total,
       coalesce(ppfvl_mean, 0) AS fema_claims_mean, coalesce(applications, 0) AS applications,
       tsa_eligible_rate, owner_rate, renter_rate
FROM claims
"""

FEATURE_TABLE_CTE = f"""
{GULF_CLAIMS_CTE},
svi AS ({SVI_FEATURES_SQL}),
acs AS (SELECT tract_geoid, total_population AS acs_total_population, median_household_income,
               state_fips AS acs_state_fips FROM ({CLEAN_ACS_SQL})),
decl AS (SELECT DISTINCT disasterNumber, fipsStateCode || fipsCountyCode AS county_fips
         FROM declared_areas),
expo AS (SELECT DISTINCT tract_geoid, disasterNumber FROM exposure_pairs),
joined AS (
  SELECT c.tract_geoid, c.disasterNumber, coalesce(c.ppfvl_sum, 0) AS fema_claims_total,
         coalesce(c.applications, 0) AS applications, coalesce(c.ppfvl_mean, 0) AS fema_claims_mean,
         c.tsa_eligible_rate, c.owner_rate, c.renter_rate,
         a.acs_total_population, s.svi_total_population,
         coalesce(a.acs_total_population, CAST(s.svi_total_population AS DOUBLE)) AS population_for_pc,
         a.median_household_income, s.pct_poverty, s.pct_elderly, s.pct_children, s.pct_black,
         s.pct_hispanic, s.pct_no_vehicle, s.pct_limited_english, s.housing_units,
         s.pct_mobile_homes, s.pct_multi_unit, s.pct_crowded_housing,
         h.max_wind_mph, h.total_rainfall_in, h.min_distance_km, h.pct_floodplain,
         CAST(CASE WHEN d.county_fips IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS in_fema_decl,
         CAST(CASE WHEN e.tract_geoid IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS in_noaa_exposure,
         s.state_abbr, s.county_name, a.acs_state_fips, s.state_fips, s.area_sq_mi
  FROM claims c
  LEFT JOIN svi s ON s.tract_geoid = c.tract_geoid
  LEFT JOIN acs a ON a.tract_geoid = c.tract_geoid
  LEFT JOIN hazard h ON h.tract_geoid = c.tract_geoid AND h.disasterNumber = c.disasterNumber
  LEFT JOIN decl d ON d.disasterNumber = c.disasterNumber AND d.county_fips = substr(c.tract_geoid, 1, 5)
  LEFT JOIN expo e ON e.tract_geoid = c.tract_geoid AND e.disasterNumber = c.disasterNumber),
features AS (
  SELECT tract_geoid, disasterNumber, fema_claims_total,
         ln(1 + CASE WHEN fema_claims_total < 0 THEN 0 ELSE fema_claims_total END)
           AS fema_claims_total_log1p,
         CASE WHEN population_for_pc > 0 THEN fema_claims_total / population_for_pc END AS fema_claims_pc,
         applications, fema_claims_mean, CAST(1 AS BIGINT) AS declaration, tsa_eligible_rate,
         owner_rate, renter_rate, acs_total_population, svi_total_population, population_for_pc,
         median_household_income, pct_poverty, pct_elderly, pct_children, pct_black, pct_hispanic,
         pct_no_vehicle, pct_limited_english, housing_units, pct_mobile_homes, pct_multi_unit,
         pct_crowded_housing, max_wind_mph, total_rainfall_in, min_distance_km, pct_floodplain,
         in_fema_decl, in_noaa_exposure,
         CASE WHEN in_fema_decl = 1 AND in_noaa_exposure = 1 THEN 'both'
              WHEN in_fema_decl = 1 THEN 'fema_only' WHEN in_noaa_exposure = 1 THEN 'noaa_only'
              ELSE 'none' END AS coverage_label,
         state_abbr, county_name, acs_state_fips, state_fips, area_sq_mi
  FROM joined)
"""

FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM features"

BASIC_FEATURE_TABLE_SQL = (
    f"WITH {FEATURE_TABLE_CTE} SELECT * EXCLUDE (in_fema_decl, in_noaa_exposure, coverage_label) "
    "FROM features")

DECLARED_TRACT_PAIRS_SQL = """
SELECT DISTINCT t.tract_geoid, d.disasterNumber
FROM tract_shapes t JOIN declared_areas d
  ON substr(t.tract_geoid, 1, 5) = d.fipsStateCode || d.fipsCountyCode
"""

HAZARD_EXPOSURE_PAIRS_SQL = "SELECT DISTINCT tract_geoid, disasterNumber FROM hazard"

SVI_SIMPLE_TABLE_SQL = """
SELECT lpad(right(FIPS, 11), 11, '0') AS tract_geoid, FIPS, ST, ST_ABBR, STATE, COUNTY, LOCATION,
       AREA_SQMI, E_TOTPOP, E_HU, EP_POV150, EP_AGE65, EP_AGE17, EP_AFAM, EP_HISP, EP_NOVEH,
       EP_LIMENG, EP_MOBILE, EP_MUNIT, EP_CROWD, RPL_THEMES
FROM svi_tracts WHERE ST_ABBR IN ('AL', 'FL', 'LA', 'MS', 'TX')
"""


# ---------------------------------------------------------------------------
# Builders over DataFrames.

def build_features(registrants: DataFrame, disasters: DataFrame, svi: DataFrame, acs_raw: DataFrame,
                   hazard: DataFrame, declared_areas: DataFrame | None,
                   exposure_pairs: DataFrame | None) -> DataFrame:
    """The 38-column feature table from its input tables.

    A missing (``None``) coverage input gives zero flags; an empty hazard table
    gives null hazard columns.
    """
    claims = R.rollup_claims(R.keep_listed_in_states(registrants, disasters))
    return features_from_claims(claims, svi, acs_raw, hazard, declared_areas, exposure_pairs)


def features_from_claims(claims: DataFrame, svi: DataFrame, acs_raw: DataFrame, hazard: DataFrame,
                         declared_areas: DataFrame | None, exposure_pairs: DataFrame | None
                         ) -> DataFrame:
    """Feature rows for the (tract, disaster) pairs of a claims rollup.

    Each pair's rows depend only on its own claims and on attribute tables, so
    a refresh can rebuild just the pairs whose claims changed.
    """
    spark = claims.sparkSession
    declared = (FE.declared_county_keys(declared_areas) if declared_areas is not None
                else FE.empty_coverage(spark, "declared"))
    exposure = (exposure_pairs.select("tract_geoid", "disasterNumber") if exposure_pairs is not None
                else FE.empty_coverage(spark, "exposure"))
    return FE.assemble_features(claims, FE.svi_features(svi), FE.clean_acs(acs_raw), hazard,
                                declared, exposure)


def load_feature_inputs(spark: SparkSession, data_dir: str, optional_inputs: bool = True) -> dict:
    """Read the feature table's inputs; hazard and coverage tables may be absent."""
    def optional(name):
        if not optional_inputs:
            return read_table(spark, data_dir, name)
        return read_optional_table(spark, table_path(data_dir, name), schemas.TABLES[name],
                                   schemas.REQUIRED[name])
    return {
        "registrants": read_table(spark, data_dir, "registrants"),
        "disasters": read_table(spark, data_dir, "disasters"),
        "svi": read_table(spark, data_dir, "svi_tracts"),
        "acs_raw": read_table(spark, data_dir, "acs_raw"),
        "hazard": optional("hazard"),
        "declared_areas": optional("declared_areas"),
        "exposure_pairs": optional("exposure_pairs"),
    }


# ---------------------------------------------------------------------------
# Jobs.

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship tract and disaster feature table (38 columns)."""
    return build_features(**load_feature_inputs(spark, data_dir))


def basic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older 35-column feature table: the flagship without coverage flags and label."""
    return feature_table(spark, data_dir).select(*FE.BASIC_FEATURE_COLUMNS)


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the feature table as headed CSV and as Parquet partitioned by disaster."""
    df = feature_table(spark, data_dir)
    paths = {"csv": os.path.join(out_dir, "features_csv"),
             "parquet": os.path.join(out_dir, "features_parquet")}
    write_parquet(df, paths["parquet"], partition_by=["disasterNumber"])
    stored = spark.read.parquet(paths["parquet"]).select(*FE.FEATURE_COLUMNS)
    write_csv(stored, paths["csv"])
    return paths


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV and Parquet under the work folder; return the stored rows."""
    stored = spark.read.parquet(write_feature_table(spark, data_dir, new_work_dir(spark, "features"))["parquet"])
    # The partition column comes back as the narrowest type that holds its values.
    return stored.withColumn("disasterNumber", F.col("disasterNumber").cast("long")).select(*FE.FEATURE_COLUMNS)


def stored_basic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the older feature table as headed CSV, cut from a typed copy; return that copy."""
    out_dir = new_work_dir(spark, "basic-features")
    write_parquet(basic_feature_table(spark, data_dir), os.path.join(out_dir, "typed"))
    stored = spark.read.parquet(os.path.join(out_dir, "typed"))
    write_csv(stored, os.path.join(out_dir, "features_csv"))
    return stored


def svi_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gulf-state tract vulnerability features."""
    return FE.svi_features(read_table(spark, data_dir, "svi_tracts"))


def acs_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean census tract rows with numeric population and income."""
    return FE.clean_acs(read_table(spark, data_dir, "acs_raw"))


def write_acs_clean_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the clean census table as Parquet and return its path."""
    path = os.path.join(out_dir, "acs_clean")
    write_parquet(acs_clean_table(spark, data_dir), path)
    return path


def stored_acs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean census table under the work folder and return it read back."""
    return spark.read.parquet(write_acs_clean_table(spark, data_dir, new_work_dir(spark, "acs")))


def claims_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gulf claims as modelling outcomes."""
    from galeworks.plans.claims import gulf_claims
    return FE.claim_outcomes(gulf_claims(spark, data_dir))


# Names that vulnerability-index files give their tract key, the preferred one first.
INDEX_KEYS = ["FIPS", "TRACTFIPS", "TRACT", "GEOID", "geoid", "TractFIPS"]


def combined_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all vulnerability-index CSV files in ``folder`` under one 11-digit tract key.

    Files are aligned by column name; ``source_file`` tells where a row comes from.
    Unreadable files are left out with a warning that names them.
    """
    rows, unreadable = read_csv_directory(spark, folder, INDEX_KEYS)
    if unreadable:
        warnings.warn(f"{len(unreadable)} unreadable index files left out: {', '.join(unreadable[:20])}", stacklevel=2)
    typed = typed_text(rows, T.StructType([T.StructField("source_file", T.StringType()), T.StructField("key_value", T.StringType()),
                                           *schemas.SVI_TRACTS.fields]))
    return typed.select("source_file", normalize_geoid(F.col("key_value")).alias("tract_geoid"), *schemas.SVI_TRACTS.names)


def write_svi_tables(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the Gulf states' index rows under an 11-digit tract key; return the paths.

    ``combined`` has every source column, ``simple`` the key and the first 20 others.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("combined", "simple")}
    gulf = rows.where(F.col("ST_ABBR").isin(GULF_STATES))
    write_parquet(gulf.withColumn("tract_geoid", normalize_geoid(F.col("FIPS"))), paths["combined"])
    stored = rows.sparkSession.read.parquet(paths["combined"])
    write_parquet(stored.select("tract_geoid", *[c for c in stored.columns if c != "tract_geoid"][:20]), paths["simple"])
    return paths


def svi_simple_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Gulf states' index rows, whole and simple; return the simple table read back."""
    paths = write_svi_tables(read_table(spark, data_dir, "svi_tracts"), new_work_dir(spark, "svi"))
    return spark.read.parquet(paths["simple"])


def declared_tract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts inside declared counties, one row per tract and disaster."""
    shapes = read_table(spark, data_dir, "tract_shapes").select("tract_geoid")
    keys = FE.declared_county_keys(read_table(spark, data_dir, "declared_areas"))
    joined = shapes.join(keys, F.substring(shapes["tract_geoid"], 1, 5) == keys["county_fips"], "inner")
    return joined.select("tract_geoid", "disasterNumber").distinct()


def hazard_exposure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tract and disaster pairs present in the hazard table."""
    return read_table(spark, data_dir, "hazard").select("tract_geoid", "disasterNumber").distinct()
