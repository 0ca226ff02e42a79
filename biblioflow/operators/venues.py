"""Venue resolution: unite venues known by title with venues known by identifiers.

Titles arrive in CSV rows and identifiers in metadata blocks, with only the
DOI in common. A DOI's venue key is ``title:<title>`` when its record names
a venue; otherwise the smallest title among DOIs that list exactly the same
identifier set; otherwise ``ids:<sorted identifiers>``. The result does not
depend on load order, and different titles never merge.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import clean, sorted_distinct

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

TITLE_PREFIX = "title:"
IDS_PREFIX = "ids:"


def venue_id_sets(cat: "Catalog") -> DataFrame:
    """Per DOI, its sorted set of venue identifiers ``(doi, ids)``."""
    return cat.venue_ids.groupBy("doi").agg(sorted_distinct("venue_id").alias("ids"))


def titles_by_id_set(cat: "Catalog") -> DataFrame:
    """Per identifier set, the smallest venue title of the DOIs listing it.

    One row per distinct set, so it is as small as the number of venues;
    the mega-venue's set is a hot key, but ``min`` aggregates partially
    before the shuffle.
    """
    titled = cat.publications.where(F.col("publication_venue").isNotNull()).select(
        F.col("id").alias("doi"), "publication_venue")
    return (venue_id_sets(cat).join(titled, "doi")
            .groupBy("ids").agg(F.min("publication_venue").alias("set_title")))


def titles_for_sets(cat: "Catalog", wanted: DataFrame) -> DataFrame:
    """``titles_by_id_set`` for the identifier sets in ``wanted`` (column ``ids``) only.

    DOIs that list any wanted identifier are found by a filter on the raw
    identifier lists, before any shuffle; only those DOIs are merged.
    """
    wanted_ids = wanted.select(F.explode("ids").alias("venue_id")).distinct()
    touching = (cat.uploads.venue_id_blocks
                .select(clean("doi").alias("doi"), F.explode("venue_ids").alias("v"))
                .select("doi", clean("v").alias("venue_id"))
                .join(wanted_ids, "venue_id", "left_semi")
                .select("doi"))
    sub = cat.restrict(touching)
    titled = sub.publications.where(F.col("publication_venue").isNotNull()).select(
        F.col("id").alias("doi"), "publication_venue")
    return (venue_id_sets(sub).join(wanted, "ids", "left_semi").join(titled, "doi")
            .groupBy("ids").agg(F.min("publication_venue").alias("set_title")))


def venue_assignment(cat: "Catalog") -> DataFrame:
    """Per DOI with a venue: ``doi, venue_key, ids, venue_type, publisher, event``.

    DOIs titled by their own record take the title key directly; only DOIs
    without a title go through the identifier-set lookup, so the shuffle on
    the set (a skewed key) carries just those rows.
    """
    records = cat.publications.select(
        F.col("id").alias("doi"), "publication_venue", "venue_type", "publisher", "event")
    joined = venue_id_sets(cat).join(records, "doi", "full")
    titled = joined.where(F.col("publication_venue").isNotNull()).withColumn(
        "venue_key", F.concat(F.lit(TITLE_PREFIX), "publication_venue"))
    untitled = (joined
                .where(F.col("publication_venue").isNull() & F.col("ids").isNotNull()
                       & (F.size("ids") > 0))
                .join(cat.title_by_id_set, "ids", "left")
                .withColumn("venue_key", F.when(
                    F.col("set_title").isNotNull(),
                    F.concat(F.lit(TITLE_PREFIX), "set_title"),
                ).otherwise(F.concat(F.lit(IDS_PREFIX), F.array_join("ids", ",")))))
    cols = ["doi", "venue_key", "ids", "venue_type", "publisher", "event"]
    return titled.select(*cols).unionByName(untitled.select(*cols))


def resolve_venues(cat: "Catalog") -> DataFrame:
    """Each DOI with its venue key ``(doi, venue_key)``."""
    return venue_assignment(cat).select("doi", "venue_key")


def title_of_key(key: str = "venue_key"):
    """The title part of a ``title:`` venue key, else null."""
    return F.when(F.col(key).startswith(TITLE_PREFIX),
                  F.substring(F.col(key), len(TITLE_PREFIX) + 1, 1 << 30))


def venue_entities(cat: "Catalog") -> DataFrame:
    """One venue record per venue key with its identifiers, type, publishers and event.

    Identifier sets are collected as distinct sets before flattening, so the
    partial aggregate of a large venue holds a few small arrays, not one
    entry per publication.
    """
    return fold_venues(venue_assignment(cat))


def fold_venues(assigned: DataFrame) -> DataFrame:
    """Collapse per-DOI venue assignments to one record per venue key."""
    return (assigned
            .groupBy("venue_key")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("ids"),
                 F.min("venue_type").alias("venue_type"),
                 sorted_distinct("publisher").alias("publishers"),
                 F.min("event").alias("event"))
            .select("venue_key", "ids", title_of_key().alias("title"), "venue_type",
                    "publishers", "event"))


def group_venues_by_ids(cat: "Catalog") -> DataFrame:
    """DOIs that list exactly the same set of venue identifiers ``(ids, dois, n_dois)``.

    The output holds every DOI of a set in one array, so the largest set's
    row is as long as its venue; the DOI lists are built by partial
    aggregation before the shuffle.
    """
    return (venue_id_sets(cat).groupBy("ids")
            .agg(F.array_sort(F.collect_list("doi")).alias("dois"),
                 F.count(F.lit(1)).alias("n_dois")))
