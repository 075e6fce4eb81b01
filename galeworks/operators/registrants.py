"""Operators over aid registrations: cleaning, rollup, versioning and profiling.

The registrations table is the one that grows with the data. Every operator here
is either a filter, a map-side-combinable aggregate or a keyed shuffle, so a hot
tract or disaster holding a large share of rows is combined inside each task
before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeworks.functions.geoid import GULF_STATES, block_to_tract
from galeworks.sources.schemas import REGISTRANTS

CLAIMS_KEYS = ["tract_geoid", "disasterNumber"]

CLAIMS_COLUMNS = ["tract_geoid", "disasterNumber", "applications", "ppfvl_sum", "ppfvl_mean",
                  "tsa_eligible_rate", "owner_rate", "renter_rate"]


def with_tract(registrants: DataFrame) -> DataFrame:
    """Add ``tract_geoid``: the first 11 characters of ``censusBlockId`` when it has that many."""
    return registrants.withColumn("tract_geoid", block_to_tract(F.col("censusBlockId")))


def _share_equal(col: Column, value: str) -> Column:
    """Share of all rows (nulls included in the denominator) exactly equal to ``value``."""
    return F.avg(F.when(col == value, 1.0).otherwise(0.0))


def rollup_claims(registrants: DataFrame) -> DataFrame:
    """Roll registrations up to one claims row per tract and disaster.

    Rows without a tract or disaster drop. ``applications`` counts non-null ids
    (repeats count again); the loss sum is 0 when no loss is known and the mean
    stays NULL then; the TSA rate leaves nulls out of its denominator while the
    owner and renter shares count every row. All aggregates are algebraic, so a
    partial aggregate runs before the single shuffle on the key.
    """
    rows = with_tract(registrants).where(
        F.col("tract_geoid").isNotNull() & F.col("disasterNumber").isNotNull())
    return (rows.groupBy(*CLAIMS_KEYS)
            .agg(F.count("id").alias("applications"),
                 F.coalesce(F.sum("ppfvl"), F.lit(0.0)).alias("ppfvl_sum"),
                 F.avg("ppfvl").alias("ppfvl_mean"),
                 F.avg(F.col("tsaEligible").cast("double")).alias("tsa_eligible_rate"),
                 _share_equal(F.col("ownRent"), "Owner").alias("owner_rate"),
                 _share_equal(F.col("ownRent"), "Renter").alias("renter_rate"))
            .select(*CLAIMS_COLUMNS))


def listed_disaster_numbers(disasters: DataFrame) -> DataFrame:
    """Distinct non-null disaster numbers of the listing (a small, fixed table)."""
    return disasters.select("disasterNumber").where(F.col("disasterNumber").isNotNull()).distinct()


def keep_listed_in_states(registrants: DataFrame, disasters: DataFrame,
                          states: list[str] = GULF_STATES) -> DataFrame:
    """Registrations of listed disasters whose state code is exactly one of ``states``.

    A semi join: a number listed under two names still keeps each row once.
    """
    in_states = registrants.where(F.col("damagedStateAbbreviation").isin(states))
    return in_states.join(listed_disaster_numbers(disasters), "disasterNumber", "left_semi")


def storm_name_lookup(disasters: DataFrame) -> DataFrame:
    """One storm name per disaster number (the smallest spelling when several exist)."""
    return (disasters.where(F.col("disasterNumber").isNotNull())
                              .groupBy("disasterNumber").agg(F.min("storm_name").alias("storm_name")))


def tag_storm_names(registrants: DataFrame, disasters: DataFrame) -> DataFrame:
    """Inner join to every listing row of the registrant's disaster.

    A number listed under two spellings yields the registrant once per spelling.
    """
    listing = disasters.select("disasterNumber", "storm_name").where(F.col("disasterNumber").isNotNull())
    return registrants.join(listing, "disasterNumber", "inner")


def latest_versions(registrants: DataFrame) -> DataFrame:
    """One row per id: the version with the greatest ``lastRefresh``, all columns as stored.

    Versions are compared as a struct led by ``lastRefresh`` and followed by every
    other column, so even two different rows sharing an id and refresh time
    resolve the same way on every run and partitioning. ``max`` over the struct
    combines map-side, so an id repeated many times is reduced inside each task
    before the shuffle on ``id``.
    """
    cols = [f.name for f in REGISTRANTS.fields]
    others = [c for c in cols if c != "lastRefresh"]
    latest = (registrants.groupBy("id")
              .agg(F.max(F.struct(F.col("lastRefresh").alias("__t"), *others)).alias("r")))
    return latest.select(*[F.col("r")["__t" if c == "lastRefresh" else c].alias(c) for c in cols])


QUARANTINE_REASONS = ["no_tract", "unknown_disaster", "state_out_of_scope"]


def quarantine_reasons(registrants: DataFrame, disasters: DataFrame,
                       states: list[str] = GULF_STATES) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL for a usable row.

    Rules in order: a tract id can be derived; the disaster is listed; the state
    code is exactly one of ``states``.
    """
    listed = listed_disaster_numbers(disasters).withColumn("__listed", F.lit(True))
    marked = registrants.join(listed, "disasterNumber", "left")
    block = F.col("censusBlockId")
    reason = (F.when(block.isNull() | (F.length(block) < 11), F.lit("no_tract"))
              .when(F.col("__listed").isNull(), F.lit("unknown_disaster"))
              .when(F.col("damagedStateAbbreviation").isNull()
                    | ~F.col("damagedStateAbbreviation").isin(states), F.lit("state_out_of_scope")))
    cols = [f.name for f in REGISTRANTS.fields]
    return marked.select(*cols, reason.alias("reason"))


def quality_profile(registrants: DataFrame) -> DataFrame:
    """Per disaster: rows, distinct ids, exact repeats, unusable tracts, loss gaps, refresh span.

    Whole rows are grouped first (one shuffle, combined map-side), so repeats are
    counted without collecting any group; distinct ids come from a second keyed
    distinct. Both results are one row per disaster and are joined null-safely.
    """
    cols = [f.name for f in REGISTRANTS.fields]
    whole = registrants.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    block = F.col("censusBlockId")
    loss = F.col("ppfvl")
    per = (whole.groupBy("disasterNumber")
           .agg(F.sum(c).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                F.sum(F.when(block.isNull(), c).otherwise(0)).alias("null_block"),
                F.sum(F.when(block.isNotNull() & (F.length(block) < 11), c).otherwise(0)).alias("short_block"),
                F.sum(F.when(loss.isNull(), c).otherwise(0)).alias("null_loss"),
                F.sum(F.when(loss < 0, c).otherwise(0)).alias("negative_loss"),
                F.sum(F.when(loss > 0, c).otherwise(0)).alias("positive_loss"),
                F.min("lastRefresh").alias("first_refresh"),
                F.max("lastRefresh").alias("last_refresh")))
    ids = (registrants.select("disasterNumber", "id").distinct()
           .groupBy("disasterNumber").agg(F.count("id").alias("distinct_ids"))
           .withColumnRenamed("disasterNumber", "d"))
    joined = per.join(ids, per["disasterNumber"].eqNullSafe(ids["d"]), "left")
    return joined.select(
        "disasterNumber", F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        *[F.col(n).cast("long").alias(n) for n in
          ["null_block", "short_block", "null_loss", "negative_loss", "positive_loss"]],
        "first_refresh", "last_refresh")


def preview_pages(registrants: DataFrame, disaster: int = 4611, page_size: int = 5000,
                  max_pages: int = 5) -> DataFrame:
    """The first ``page_size * max_pages`` registrations of one disaster, in id order, paged.

    The limit is the point of a preview. Spark runs it as a per-partition top-k
    followed by a merge, so only the preview rows leave their tasks; numbering
    then runs over that bounded set alone.
    """
    cap = page_size * max_pages
    rows = (registrants.where(F.col("disasterNumber") == F.lit(disaster))
            .select("id", "disasterNumber", "lastRefresh", "ppfvl", "censusBlockId")
            .orderBy("id", "lastRefresh").limit(cap))
    pos = F.row_number().over(Window.orderBy("id", "lastRefresh"))
    return rows.select(
        (F.floor((pos - 1) / F.lit(page_size)) + 1).cast("long").alias("page"),
        "id", "disasterNumber", "lastRefresh", "ppfvl", "censusBlockId")


def has_news(stored: DataFrame, batch: DataFrame) -> bool:
    """Whether ``merge_newer`` would change the stored table; only ids and refresh times are shuffled."""
    times = stored.select("id", F.col("lastRefresh").alias("__t"), F.lit(True).alias("__stored"))
    newer = (F.col("__stored").isNull() | (F.col("lastRefresh") > F.col("__t"))
             | (F.col("__t").isNull() & F.col("lastRefresh").isNotNull()))
    return not batch.select("id", "lastRefresh").join(times, "id", "left").where(newer).isEmpty()


# Up to so many rows of a batch are sent to every task that reads the stored table.
SMALL_BATCH = 100_000


def merge_newer(stored: DataFrame, batch: DataFrame, small: int = SMALL_BATCH) -> DataFrame:
    """Merge a batch into a table keyed by id: only a strictly newer version replaces.

    All rows of an id meet in one grouped ``max`` over a struct led by ``lastRefresh`` and
    then a stored-first flag, so each row is shuffled once. With a batch of at most ``small``
    rows, only stored rows of its ids are; the others pass through, as do stored rows
    without an id. An equal or older batch version never displaces the stored row; among
    batch rows of one id the latest wins, as in ``latest_versions``. Merging the same batch
    twice gives the same table.
    """
    cols = [f.name for f in REGISTRANTS.fields]
    rest = [c for c in cols if c not in ("id", "lastRefresh")]
    if batch.limit(small + 1).count() <= small:
        ids = F.broadcast(batch.select("id").where(F.col("id").isNotNull()).distinct())
        untouched, affected = stored.join(ids, "id", "left_anti"), stored.join(ids, "id", "left_semi")
    else:
        untouched, affected = stored.where(F.col("id").isNull()), stored.where(F.col("id").isNotNull())
    both = (affected.select(*cols, F.lit(1).alias("__stored"))
            .unionByName(batch.select(*cols, F.lit(0).alias("__stored"))))
    best = both.groupBy("id").agg(F.max(F.struct(
        F.col("lastRefresh").alias("__t"), "__stored", *rest)).alias("r"))
    merged = best.select("id", *[F.col("r")[c].alias(c) for c in rest],
                         F.col("r")["__t"].alias("lastRefresh")).select(*cols)
    return untouched.select(*cols).unionByName(merged)


def replace_keys(stored: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not in ``changed``, plus every ``changed`` row."""
    kept = stored.join(changed.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changed.select(*stored.columns))
