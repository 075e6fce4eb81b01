"""Readers of saved service responses: registration pages and census matrices.

Both read a folder or a glob of JSON files, one document a file. A file that is not valid
JSON stops the job, so that no page goes missing unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeworks.operators.registrants import keep_listed_in_states
from galeworks.sources.schemas import REGISTRANTS
from galeworks.sources.writers import write_csv

# The only field of a page; it holds the page's records.
PAGE_FIELD = "IndividualAssistanceHousingRegistrantsLargeDisasters"
PAGE_RECORD = T.StructType([f for f in REGISTRANTS.fields if f.name != "lastRefresh"])
CENSUS_COLUMNS = ["GEO_ID", "NAME", "B01003_001E", "B19013_001E"]


def read_registrant_pages(spark: SparkSession, path: str, disasters: DataFrame) -> DataFrame:
    """Records of all pages that belong to a listed disaster and a Gulf state.

    Absent and null fields are both null; an empty page gives no rows; repeats stay.
    """
    pages = (spark.read.schema(T.StructType([T.StructField(PAGE_FIELD, T.ArrayType(PAGE_RECORD))]))
             .json(path, multiLine=True, mode="FAILFAST"))
    return keep_listed_in_states(pages.select(F.inline(PAGE_FIELD)), disasters).select(*PAGE_RECORD.names)


def read_census_matrices(spark: SparkSession, path: str, state: str = r"(\d{2})\.json$") -> DataFrame:
    """Rows of census responses whose first array names the columns, in any order.

    All values stay text. ``state_fips`` is what the pattern ``state`` captures in the
    file's name, or null where it does not match.
    """
    matrix = F.from_json("value", "array<array<string>>", {"mode": "FAILFAST"})
    files = spark.read.text(path, wholetext=True).select(
        matrix.alias("matrix"), F.nullif(F.regexp_extract(F.input_file_name(), state, 1), F.lit("")).alias("state_fips"))
    rows = files.select("state_fips", F.col("matrix")[0].alias("header"),
                        F.explode(F.slice("matrix", F.lit(2), F.size("matrix"))).alias("row"))
    return rows.select(*[F.get("row", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c)
                         for c in CENSUS_COLUMNS], "state_fips")


def combine_census_matrices(spark: SparkSession, path: str, out: str, state: str = r"(\d{2})\.json$") -> DataFrame:
    """Write all census responses as one headed CSV table at ``out`` and return their rows."""
    rows = read_census_matrices(spark, path, state)
    write_csv(rows, out)
    return rows
