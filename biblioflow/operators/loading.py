"""Load upload tables into the canonical catalog tables.

Each loader cleans values (trim, empty is null, case kept), drops what
cannot be keyed, and merges repeated uploads with a fixed precedence: the
lowest batch wins, ties go to the smallest value. Arrival time never
matters, so loading batches in any order gives the same rows. Every merge
is a single ``groupBy`` on the entity key whose partial aggregation runs
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import (
    PUBLICATION_TYPES,
    VENUE_TYPES,
    clean,
    clean_choice,
    clean_year,
    first_by_precedence,
)

# Columns of a merged publication record, in output order.
PUBLICATION_COLUMNS = (
    "id", "title", "type", "publication_year", "issue", "volume", "chapter",
    "publication_venue", "venue_type", "publisher", "event",
)
MERGED_ATTRIBUTES = PUBLICATION_COLUMNS[1:]


def clean_publication_rows(pub_rows: DataFrame) -> DataFrame:
    """Clean every CSV value; the year becomes an integer, types a known value or null.

    Keeps ``batch`` and drops the upload bookkeeping that never affects a
    merge. Rows whose clean id is null are kept here; see
    :func:`valid_publication_rows`.
    """
    return pub_rows.select(
        clean("id").alias("id"),
        clean("title").alias("title"),
        clean_choice("type", PUBLICATION_TYPES).alias("type"),
        clean_year("publication_year").alias("publication_year"),
        clean("issue").alias("issue"),
        clean("volume").alias("volume"),
        clean("chapter").alias("chapter"),
        clean("publication_venue").alias("publication_venue"),
        clean_choice("venue_type", VENUE_TYPES).alias("venue_type"),
        clean("publisher").alias("publisher"),
        clean("event").alias("event"),
        F.col("batch"),
    )


def valid_publication_rows(pub_rows: DataFrame) -> DataFrame:
    """Cleaned publication rows that have an id."""
    return clean_publication_rows(pub_rows).where(F.col("id").isNotNull())


def merge_publication_rows(rows: DataFrame) -> DataFrame:
    """One record per id: each attribute from the lowest batch holding a value."""
    aggs = [first_by_precedence(c, "batch").alias(c) for c in MERGED_ATTRIBUTES]
    return (rows.groupBy("id")
            .agg(*aggs, F.min("batch").alias("first_batch"))
            .select(*PUBLICATION_COLUMNS, "first_batch"))


def load_publication_records(pub_rows: DataFrame) -> DataFrame:
    """Merged publication record per DOI over all valid CSV rows and batches."""
    return merge_publication_rows(valid_publication_rows(pub_rows))


def quarantine_publication_rows(pub_rows: DataFrame) -> DataFrame:
    """Distinct CSV rows that cannot be loaded because their id is missing."""
    return (pub_rows.where(clean("id").isNull())
            .distinct()
            .select("file_id", "batch", "received_at", "title",
                    F.lit("missing id").alias("reason")))


def author_entries(author_blocks: DataFrame) -> DataFrame:
    """One row per entry of an authors list, with its 0-based list position.

    The position counts every entry of the list, including entries that
    carry no ORCID.
    """
    return (author_blocks
            .select(clean("doi").alias("doi"), "batch",
                    F.posexplode("authors").alias("pos", "a"))
            .select("doi", "batch", "pos",
                    clean("a.orcid").alias("orcid"),
                    clean("a.given").alias("given_name"),
                    clean("a.family").alias("family_name")))


def load_author_blocks(author_blocks: DataFrame) -> DataFrame:
    """Authorships: one row per (doi, orcid) from the lowest batch listing it.

    ``pos`` is the first position of the ORCID in that batch's lists and the
    names are those of that entry. Rows are hash-partitioned by DOI alone,
    which also satisfies the (doi, orcid) grouping, so per-DOI author lists
    built on top need no second shuffle. A DOI's rows are bounded by its
    author lists, so the DOI is not a skewed key.
    """
    first = F.min(F.struct("batch", "pos", "given_name", "family_name")).alias("m")
    return (author_entries(author_blocks)
            .where(F.col("doi").isNotNull() & F.col("orcid").isNotNull())
            .repartition("doi")
            .groupBy("doi", "orcid").agg(first)
            .select("doi", "orcid", "m.batch", "m.pos", "m.given_name", "m.family_name"))


def load_venue_id_blocks(venue_id_blocks: DataFrame) -> DataFrame:
    """Links from each DOI to each venue identifier, from the lowest batch listing it.

    Partitioned by DOI alone, so per-DOI identifier sets need no second shuffle.
    """
    return (venue_id_blocks
            .select(clean("doi").alias("doi"), "batch",
                    F.posexplode("venue_ids").alias("pos", "v"))
            .select("doi", "batch", "pos", clean("v").alias("venue_id"))
            .where(F.col("doi").isNotNull() & F.col("venue_id").isNotNull())
            .repartition("doi")
            .groupBy("doi", "venue_id").agg(F.min(F.struct("batch", "pos")).alias("m"))
            .select("doi", "venue_id", "m.batch", "m.pos"))


def reference_lists_from_blocks(reference_blocks: DataFrame) -> DataFrame:
    """Per citing DOI, the sorted distinct cited DOIs over all its lists.

    A DOI whose lists hold no DOI gets an empty array: it is known to cite
    nothing. A later, shorter list removes nothing.
    """
    return (reference_blocks
            .select(clean("doi").alias("doi"), F.explode_outer("cites").alias("c"))
            .where(F.col("doi").isNotNull())
            .groupBy("doi")
            .agg(F.array_sort(F.collect_set(clean("c"))).alias("cites")))


def edges_from_reference_lists(reference_lists: DataFrame) -> DataFrame:
    """The citation edge list; a work that cites nothing keeps one row with a null cited DOI."""
    return reference_lists.select(F.col("doi").alias("citing_doi"),
                                  F.explode_outer("cites").alias("cited_doi"))


def load_reference_blocks(reference_blocks: DataFrame) -> DataFrame:
    """Distinct citation edges over all reference blocks, keeping works that cite nothing."""
    return edges_from_reference_lists(reference_lists_from_blocks(reference_blocks))


def load_publisher_blocks(publisher_blocks: DataFrame) -> DataFrame:
    """One row per publisher id with the name of the lowest batch that names it."""
    return (publisher_blocks
            .select(F.coalesce(clean("id"), clean("map_key")).alias("publisher_id"),
                    clean("name").alias("name"), "batch")
            .where(F.col("publisher_id").isNotNull())
            .groupBy("publisher_id")
            .agg(first_by_precedence("name", "batch").alias("name")))


def block_dois(block: DataFrame) -> DataFrame:
    """Distinct clean DOIs that have an entry in a metadata block table."""
    return (block.select(clean("doi").alias("doi"))
            .where(F.col("doi").isNotNull()).distinct())


# Mergeable states ------------------------------------------------------------
#
# Every loader above is a fold with ``min`` over structs that carry the
# precedence, which is associative, commutative and idempotent. The helpers
# below expose that fold's partial state, so stores and streams can merge a
# new batch into stored state in any order, any number of times, and still
# equal a full load.


def publication_state(rows: DataFrame) -> DataFrame:
    """Partial merge state of valid cleaned rows: per id, ``(batch, value)`` per attribute."""
    aggs = [F.min(F.when(F.col(c).isNotNull(), F.struct("batch", F.col(c).alias("v"))))
            .alias(c) for c in MERGED_ATTRIBUTES]
    return rows.groupBy("id").agg(*aggs, F.min("batch").alias("first_batch"))


def merge_publication_states(states: DataFrame) -> DataFrame:
    """Merge several partial states of the same ids into one."""
    aggs = [F.min(c).alias(c) for c in MERGED_ATTRIBUTES]
    return states.groupBy("id").agg(*aggs, F.min("first_batch").alias("first_batch"))


def publications_from_state(state: DataFrame) -> DataFrame:
    """Merged records from a publication state."""
    return state.select("id", *[F.col(c).getField("v").alias(c) for c in MERGED_ATTRIBUTES],
                        "first_batch")


def merge_authorships(rows: DataFrame) -> DataFrame:
    """Merge authorship rows (any mix of stored and new) per (doi, orcid)."""
    first = F.min(F.struct("batch", "pos", "given_name", "family_name")).alias("m")
    return (rows.groupBy("doi", "orcid").agg(first)
            .select("doi", "orcid", "m.batch", "m.pos", "m.given_name", "m.family_name"))


def merge_venue_links(rows: DataFrame) -> DataFrame:
    """Merge venue identifier links per (doi, venue_id)."""
    return (rows.groupBy("doi", "venue_id").agg(F.min(F.struct("batch", "pos")).alias("m"))
            .select("doi", "venue_id", "m.batch", "m.pos"))


def merge_reference_lists(lists: DataFrame) -> DataFrame:
    """Merge reference lists per citing DOI: the sorted union."""
    return (lists.select("doi", F.explode_outer("cites").alias("c"))
            .groupBy("doi").agg(F.array_sort(F.collect_set("c")).alias("cites")))


def publisher_state(publisher_blocks: DataFrame) -> DataFrame:
    """Partial state of publisher blocks: per id, the ``(batch, name)`` to keep."""
    return (publisher_blocks
            .select(F.coalesce(clean("id"), clean("map_key")).alias("publisher_id"),
                    clean("name").alias("name"), "batch")
            .where(F.col("publisher_id").isNotNull())
            .groupBy("publisher_id")
            .agg(F.min(F.when(F.col("name").isNotNull(), F.struct("batch", "name"))).alias("n")))


def merge_publisher_states(states: DataFrame) -> DataFrame:
    return states.groupBy("publisher_id").agg(F.min("n").alias("n"))


def publishers_from_state(state: DataFrame) -> DataFrame:
    return state.select("publisher_id", F.col("n").getField("name").alias("name"))


def person_state(author_blocks: DataFrame, orcids: DataFrame | None = None) -> DataFrame:
    """Partial state of people: per ORCID, the ``(batch, given_name, family_name)`` to keep.

    With ``orcids`` (column ``orcid``), everybody else's entries are dropped before the merge.
    """
    named = F.col("given_name").isNotNull() | F.col("family_name").isNotNull()
    entries = author_entries(author_blocks).where(F.col("orcid").isNotNull())
    if orcids is not None:
        entries = entries.join(orcids, "orcid", "left_semi")
    return (entries.groupBy("orcid")
            .agg(F.min(F.when(named, F.struct("batch", "given_name", "family_name"))).alias("n")))


def merge_person_states(states: DataFrame) -> DataFrame:
    return states.groupBy("orcid").agg(F.min("n").alias("n"))


def load_people(author_blocks: DataFrame, orcids: DataFrame | None = None) -> DataFrame:
    """One person per ORCID, or per ORCID of ``orcids``, with the name pair of the lowest batch that gives one.

    Ties within a batch go to the smallest pair, given name first, null
    before any text. Both names come from the same entry.
    """
    return person_state(author_blocks, orcids).select(F.col("orcid").alias("id"), "n.given_name", "n.family_name")


def quarantine_rows_stream(pub_rows: DataFrame) -> DataFrame:
    """Rows without an id, as they arrive; repeats are removed when the report is read."""
    return pub_rows.where(clean("id").isNull())
