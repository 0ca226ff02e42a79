"""Parameterised catalog queries and link traversal.

Selective queries first find the matching DOIs with a filter that runs
before any shuffle, then build full records only for those DOIs through
``Catalog.restrict``. Rankings aggregate before they rank, and keep every
tie by joining to the maximum rather than ranking in a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import (
    PUBLICATION_TYPES,
    VENUE_TYPES,
    clean,
    contains_ignoring_case,
)
from biblioflow.operators.entities import (
    citation_counts,
    doi_universe,
    organization_entities,
    person_entities,
    publication_entities,
    venue_citation_counts,
)
from biblioflow.operators import loading
from biblioflow.operators.loading import author_entries, valid_publication_rows
from biblioflow.operators.venues import (
    fold_venues,
    resolve_venues,
    venue_assignment,
    venue_entities,
)
from biblioflow.session import write_table

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """The rows whose ``measure`` equals its maximum, all ties included.

    The maximum is a one-row aggregate, so broadcasting it is always safe;
    the rows themselves never pass through a single partition.
    """
    best = df.agg(F.max(measure).alias(measure))
    return df.join(F.broadcast(best), measure)


def doi_frame(spark, dois: Iterable[str] | DataFrame, column: str = "doi") -> DataFrame:
    """A one-column DataFrame ``doi`` from a DataFrame column or a Python list."""
    if isinstance(dois, DataFrame):
        return dois.select(F.col(column).alias("doi"))
    return spark.createDataFrame([(d,) for d in dict.fromkeys(dois)], "doi string")


def publications_for(cat: "Catalog", dois: DataFrame) -> DataFrame:
    """Full publication records of the given DOIs only."""
    return publication_entities(cat.restrict(dois))


def _candidates(cat: "Catalog", column: str, value) -> DataFrame:
    """DOIs with at least one valid row whose cleaned ``column`` equals ``value``.

    A merged attribute is always one of the DOI's row values, so these are
    the only DOIs whose merged value can equal ``value``. The filter runs on
    the scan, before the merge shuffle, which then moves only these DOIs.
    """
    return (valid_publication_rows(cat.uploads.pub_rows)
            .where(F.col(column) == F.lit(value)).select(F.col("id").alias("doi")))


def publications_in_year(cat: "Catalog", year: int) -> DataFrame:
    """Publication records of one year, with ordered authors and cited works."""
    candidates = cat.restrict(_candidates(cat, "publication_year", int(year)))
    return publication_entities(candidates).where(F.col("publication_year") == int(year))


def publications_by_type(cat: "Catalog", type_: str) -> DataFrame:
    """Publication records of one type (argument trimmed and lower-cased).

    There are only three types, so each holds a large share of the catalog:
    looking its works up in every upload table would move more rows than
    merging the tables once does.
    """
    t = type_.strip().lower()
    if t not in PUBLICATION_TYPES:
        return publication_entities(cat).limit(0)
    works = cat.publications.where(F.col("type") == t).select(F.col("id").alias("doi"))
    return publication_entities(cat, works.join(resolve_venues(cat), "doi", "left"))


def publications_by_venue_type(cat: "Catalog", venue_type: str) -> DataFrame:
    """Merged records whose venue type equals the argument (trimmed, lower-cased)."""
    vt = venue_type.strip().lower()
    if vt not in VENUE_TYPES:
        return cat.publications.limit(0)
    candidates = _candidates(cat, "venue_type", vt)
    records = loading.load_publication_records(
        cat.uploads.pub_rows.join(candidates, clean("id") == candidates["doi"], "left_semi"))
    return records.where(F.col("venue_type") == vt)


def publications_by_author_id(cat: "Catalog", orcid: str) -> DataFrame:
    """Records of works listing the exact ORCID, with all their co-authors."""
    keys = (author_entries(cat.uploads.author_blocks)
            .where((F.col("orcid") == F.lit(orcid)) & F.col("doi").isNotNull())
            .select("doi"))
    return publications_for(cat, keys)


def matching_people(cat: "Catalog", text: str) -> DataFrame:
    """People whose chosen given or family name contains ``text``, ignoring case.

    The chosen spelling is one of the person's entries, so only ORCIDs with
    some matching entry are merged; the filter runs before the shuffle.
    """
    def matches():
        return (contains_ignoring_case("given_name", text)
                | contains_ignoring_case("family_name", text))

    candidates = (author_entries(cat.uploads.author_blocks)
                  .where(F.col("orcid").isNotNull() & matches()).select("orcid"))
    return people_for(cat, candidates).where(matches())


def publications_by_author_name(cat: "Catalog", text: str) -> DataFrame:
    """Records of works with an author whose name contains ``text``; all co-authors listed."""
    people = materialised(cat, matching_people(cat, text).select(F.col("id").alias("orcid")))
    keys = (author_entries(cat.uploads.author_blocks)
            .where(F.col("doi").isNotNull())
            .join(people, "orcid", "left_semi")
            .select("doi"))
    return publications_for(cat, keys)


def materialised(cat: "Catalog", df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, for a result used by two branches.

    Without it, each branch would re-run the plan that produced ``df``, and
    joins would not know whether it is small enough to broadcast.
    """
    return write_table(df, "query-step")


def most_cited_publications(cat: "Catalog") -> DataFrame:
    """Publications tied at the highest incoming citation count, with that count.

    The ties are written once, so the count over all citation edges runs a
    single time for both the record lookup and the final join.
    """
    top = materialised(cat, top_with_ties(citation_counts(cat), "citation_count"))
    return (publications_for(cat, top.select("doi"))
            .join(top.withColumnRenamed("doi", "id"), "id"))


def most_cited_venues(cat: "Catalog") -> DataFrame:
    """Venues tied at the highest count of citations to their works, with that count.

    Counting needs every DOI's venue, so the one venue assignment feeds both
    the counts and the venue records. Venues are few next to works, so every
    venue record is folded (partial aggregation per venue before the shuffle)
    and the ranking runs over that one small table, whose two uses in the
    ranking share their exchanges.
    """
    assigned = venue_assignment(cat)
    counts = (citation_counts(cat).join(assigned.select("doi", "venue_key"), "doi")
              .groupBy("venue_key").agg(F.sum("citation_count").alias("citation_count")))
    ranked = fold_venues(assigned).join(counts, "venue_key")
    return top_with_ties(ranked, "citation_count").select(*ranked.columns)


def venues_by_publisher(cat: "Catalog", publisher_id: str) -> DataFrame:
    """Venue records whose publishers include the exact publisher id."""
    return venue_entities(cat).where(F.array_contains("publishers", publisher_id))


def publications_in_venue(cat: "Catalog", venue_id: str, match: str = "exact") -> DataFrame:
    """Records of any type in the venue(s) having the identifier.

    A venue's identifiers are the union of its DOIs' identifiers, so the
    matching venues are those of DOIs whose own list matches. Every DOI's venue
    is found once and written; only the matching venues' DOIs are then merged
    and enriched.
    """
    if match == "exact":
        matches = F.array_contains("ids", venue_id)
    elif match == "contains":
        matches = F.exists("ids", lambda x: x.contains(F.lit(venue_id)))
    else:
        raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")
    placed = materialised(cat, venue_assignment(cat).select("doi", "venue_key", matches.alias("matches")))
    members = placed.join(placed.where("matches").select("venue_key").distinct(), "venue_key", "left_semi")
    members = members.select("doi", "venue_key")
    return publication_entities(cat.restrict(members), members)


def articles_in_journal(cat: "Catalog", *, venue_id: str, match: str = "exact") -> DataFrame:
    """Journal articles of the venue with the identifier."""
    return publications_in_venue(cat, venue_id, match).where(F.col("type") == "journal-article")


def articles_in_volume(cat: "Catalog", *, venue_id: str, volume: str | int) -> DataFrame:
    """Journal articles of one volume; volumes compare as exact strings."""
    return articles_in_journal(cat, venue_id=venue_id).where(F.col("volume") == str(volume))


def articles_in_issue(cat: "Catalog", *, venue_id: str, volume: str | int,
                      issue: str | int) -> DataFrame:
    """Journal articles of one issue of one volume; both compare as exact strings."""
    return (articles_in_volume(cat, venue_id=venue_id, volume=volume)
            .where(F.col("issue") == str(issue)))


def proceedings_by_event(cat: "Catalog", text: str) -> DataFrame:
    """Proceedings venues whose event contains ``text``, ignoring case."""
    return venue_entities(cat).where((F.col("venue_type") == "proceedings") & contains_ignoring_case("event", text))


def publication_authors(cat: "Catalog", doi: str) -> DataFrame:
    """The distinct people who wrote one DOI."""
    orcids = (author_entries(cat.uploads.author_blocks)
              .where((F.col("doi") == F.lit(doi)) & F.col("orcid").isNotNull())
              .select("orcid").distinct())
    return people_for(cat, orcids)


def people_for(cat: "Catalog", orcids: DataFrame) -> DataFrame:
    """Person records of the given ORCIDs (column ``orcid``) only.

    The ORCIDs are written first: Spark then knows that they are few, and drops
    everybody else's author entries before it merges them.
    """
    wanted = write_table(orcids.select("orcid").distinct(), "orcids")
    return cat.people_of(wanted)


def publishers_of_publications(cat: "Catalog", dois: Iterable[str] | DataFrame) -> DataFrame:
    """The distinct publishers, with names where known, behind a list of DOIs."""
    keys = doi_frame(cat.spark, dois)
    ids = (cat.restrict(keys).publications.where(F.col("publisher").isNotNull())
           .select(F.col("publisher").alias("id")).distinct())
    names = cat.publishers.select(F.col("publisher_id").alias("id"), "name")
    return ids.join(names, "id", "left")


def publications_by_doi_list(cat: "Catalog", dois: Iterable[str] | DataFrame) -> DataFrame:
    """Full records of the listed DOIs; unknown DOIs are ignored, repeats count once."""
    return publications_for(cat, doi_frame(cat.spark, dois).distinct())


# Link traversal ---------------------------------------------------------


def publication_author_people(cat: "Catalog") -> DataFrame:
    """Each publication with its authors expanded into people, in author order."""
    people = person_entities(cat).withColumnRenamed("id", "orcid")
    lists = (cat.authors.select("doi", "pos", "orcid")
             .join(people, "orcid", "left")
             .groupBy("doi")
             .agg(F.array_sort(F.collect_list(
                 F.struct("pos", "orcid", "given_name", "family_name"))).alias("p"))
             .select(F.col("doi").alias("id"), F.transform("p", lambda x: F.struct(
                 x["orcid"].alias("id"), x["given_name"].alias("given_name"),
                 x["family_name"].alias("family_name"))).alias("people")))
    empty = F.array().cast("array<struct<id:string,given_name:string,family_name:string>>")
    return (doi_universe(cat).select(F.col("doi").alias("id"))
            .join(lists, "id", "left")
            .select("id", F.coalesce("people", empty).alias("people")))


def cited_publications(cat: "Catalog", year: int) -> DataFrame:
    """One citation hop from the works of a year to the full records they cite.

    The hops are written once, so the year's records are built a single time
    for both the cited-record lookup and the join back to the citing works.
    """
    citing = publications_in_year(cat, year)
    hops = materialised(cat, citing.select(F.col("id").alias("citing_id"),
                                           F.explode("cites").alias("id")))
    cited = publications_for(cat, hops.select(F.col("id").alias("doi")).distinct())
    return hops.join(cited, "id").select("citing_id", *[c for c in cited.columns])


def publication_venue_records(cat: "Catalog") -> DataFrame:
    """Each publication with its venue record packed in a struct, or null."""
    venues = venue_entities(cat)
    packed = venues.select("venue_key", F.struct(*venues.columns).alias("venue"))
    return (publication_entities(cat).select("id", "venue_key")
            .join(packed, "venue_key", "left")
            .select("id", "venue"))


def venue_publisher_records(cat: "Catalog") -> DataFrame:
    """Each venue with its publisher ids expanded into organizations, sorted by id."""
    orgs = organization_entities(cat)
    links = (venue_entities(cat).select("venue_key", F.explode("publishers").alias("id"))
             .join(orgs, "id", "left")
             .groupBy("venue_key")
             .agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("organizations")))
    empty = F.array().cast("array<struct<id:string,name:string>>")
    return (venue_entities(cat).select("venue_key")
            .join(links, "venue_key", "left")
            .select("venue_key", F.coalesce("organizations", empty).alias("organizations")))
