"""A library: the works, venues, people and organizations of one or more sources, resolved and stored.

Sources (upload catalogs, stored catalogs, graph exports) state what they know
of a work in partial rows. :func:`merge_sources` folds those into one row per
DOI, :func:`resolve` finds each work's venue, and :meth:`Library.stored` writes
the result as tables. The catalog queries are then filters on those tables:
they read the files that hold their answer and resolve nothing again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import contains_ignoring_case, first_by_precedence
from biblioflow.operators.entities import author_lists, organization_entities, person_entities
from biblioflow.operators.queries import top_with_ties
from biblioflow.operators.venues import IDS_PREFIX, TITLE_PREFIX, title_of_key, venue_id_sets
from biblioflow.session import write_table

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

#: What a source may state of a work: single values, then lists. Venue columns are what its venues have.
WORK_SCALARS = {"title": "string", "type": "string", "publication_year": "int", "issue": "string", "volume": "string",
                "chapter": "string", "publication_venue": "string", "venue_type": "string", "event": "string"}
WORK_LISTS = ("publishers", "venue_ids", "authors", "cites")


@dataclass(frozen=True)
class Statements:
    """What sources state: partial ``works``, ``people`` (id, given_name, family_name) and ``organizations`` (id, name).

    Each row has its ``source``, see :func:`source_rank`; lower ones take precedence.
    """

    works: DataFrame
    people: DataFrame
    organizations: DataFrame

    def union(self, other: "Statements") -> "Statements":
        return Statements(self.works.unionByName(other.works), self.people.unionByName(other.people),
                          self.organizations.unionByName(other.organizations))


def source_rank(kind: int, number: Column | int = 0) -> Column:
    """Place of a source among all: kinds of sources follow each other, then the sources of a kind by number."""
    return F.struct(F.lit(kind).alias("kind"), (F.lit(number) if isinstance(number, int) else number).cast("long").alias("number"))


def partial_works(df: DataFrame) -> DataFrame:
    """``df`` (source, id and some work columns) with all work columns; those it lacks are null."""
    have = set(df.columns)
    typed = WORK_SCALARS | dict.fromkeys(WORK_LISTS, "array<string>")
    return df.select("source", "id", *[F.col(c) if c in have else F.lit(None).cast(t).alias(c) for c, t in typed.items()])


def catalog_statements(cat: "Catalog", kind: int = 0) -> Statements:
    """What a catalog of uploads states of its works, people and organizations."""
    by_doi = lambda df, *columns: df.select(F.col("doi").alias("id"), *columns)
    parts = [cat.publications.withColumn("publishers", F.array_compact(F.array("publisher"))),
             by_doi(author_lists(cat), "authors"), by_doi(venue_id_sets(cat), F.col("ids").alias("venue_ids")),
             by_doi(cat.reference_lists, "cites"), by_doi(cat.author_dois), by_doi(cat.venue_id_dois)]
    rank = source_rank(kind).alias("source")
    return Statements(reduce(DataFrame.unionByName, [partial_works(p.select(rank, "*")) for p in parts]),
                      person_entities(cat).select(rank, "*"), organization_entities(cat).select(rank, "*"))


def _united(column: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))


def merge_sources(stated: Statements) -> Statements:
    """One row per work, person and organization over all sources.

    A single value comes from the first source that has one, a person's two
    names together; within a source the smallest value wins. Lists are united:
    authors keep the order of the first source, and each later source adds its
    new ones, sorted. Works that are only cited get a row of their own.
    """
    lists = F.array_sort(F.collect_list(F.when(F.size("authors") > 0, F.struct("source", "authors"))))
    added = F.reduce(F.slice(lists, 2, 1 << 30), F.coalesce(F.get(lists, F.lit(0))["authors"], F.array().cast("array<string>")),
                     lambda known, more: F.concat(known, F.array_sort(F.array_except(more["authors"], known))))
    works = stated.works.groupBy("id").agg(
        *[first_by_precedence(c, "source").alias(c) for c in WORK_SCALARS],
        *[added.alias(c) if c == "authors" else _united(c).alias(c) for c in WORK_LISTS])
    works = write_table(works, "merged-works")
    cited = works.select(F.explode("cites").alias("id")).distinct().join(works, "id", "left_anti")
    nothing = [F.array().cast("array<string>").alias(c) for c in WORK_LISTS]
    named = F.col("given_name").isNotNull() | F.col("family_name").isNotNull()
    people = stated.people.groupBy("id").agg(F.min(F.when(named, F.struct("source", "given_name", "family_name"))).alias("m"))
    return Statements(works.unionByName(cited.select("id", *nothing), allowMissingColumns=True),
                      people.select("id", "m.given_name", "m.family_name"),
                      stated.organizations.groupBy("id").agg(first_by_precedence("name", "source").alias("name")))


def resolve(works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``works`` with their ``venue_key``, and one row per venue.

    Works are matched to venues as in :mod:`biblioflow.operators.venues`: by
    title, else by works with a title and the same identifiers, else by
    identifiers. Only works without a title are shuffled by identifiers.
    """
    titled, rest = F.col("publication_venue").isNotNull(), F.size("venue_ids") > 0
    set_titles = works.where(titled & rest).groupBy("venue_ids").agg(F.min("publication_venue").alias("set_title"))
    own = works.where(titled).withColumn("venue_key", F.concat(F.lit(TITLE_PREFIX), "publication_venue"))
    shared = (works.where(~titled & rest).join(set_titles, "venue_ids", "left")
              .withColumn("venue_key", F.coalesce(F.concat(F.lit(TITLE_PREFIX), "set_title"),
                                                  F.concat(F.lit(IDS_PREFIX), F.array_join("venue_ids", ",")))).drop("set_title"))
    none = works.where(~titled & ~rest).withColumn("venue_key", F.lit(None).cast("string"))
    keyed = write_table(own.unionByName(shared).unionByName(none).repartitionByRange("id").sortWithinPartitions("id"), "works")
    venues = (keyed.where("venue_key is not null").groupBy("venue_key")
              .agg(_united("venue_ids").alias("ids"), F.min("venue_type").alias("venue_type"),
                   _united("publishers").alias("publishers"), F.min("event").alias("event"))
              .select("venue_key", "ids", title_of_key().alias("title"), "venue_type", "publishers", "event"))
    return keyed, venues


@dataclass(frozen=True)
class Library:
    """Resolved tables and the catalog queries on them."""

    works: DataFrame
    venues: DataFrame
    people: DataFrame
    organizations: DataFrame

    @classmethod
    def stored(cls, stated: Statements) -> "Library":
        """Merge and resolve what sources state, and write it as tables below the shared folder."""
        merged = merge_sources(stated)
        works, venues = resolve(merged.works)
        works = works.withColumn("publication_venue", title_of_key())
        return cls(works, write_table(venues, "venues"), write_table(merged.people, "people"),
                   write_table(merged.organizations, "organizations"))

    # Works ---------------------------------------------------------------

    def publications_in_year(self, year: int) -> DataFrame:
        return self.works.where(F.col("publication_year") == int(year))

    def publications_by_author_id(self, orcid: str) -> DataFrame:
        return self.works.where(F.array_contains("authors", orcid))

    def publications_by_author_name(self, text: str) -> DataFrame:
        """Works by anyone whose given or family name contains ``text``, ignoring case."""
        found = self.people.where(contains_ignoring_case("given_name", text) | contains_ignoring_case("family_name", text))
        written = self.works.select("id", F.explode("authors").alias("author"))
        theirs = written.join(found.select(F.col("id").alias("author")), "author", "left_semi").select("id")
        return self.works.join(theirs, "id", "left_semi")

    def publications_in_venue(self, venue_id: str, match: str = "exact") -> DataFrame:
        """Works of any type in the venues that have the identifier, or with ``contains`` one that holds it."""
        if match not in ("exact", "contains"):
            raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")
        has = (F.array_contains("ids", venue_id) if match == "exact"
               else F.exists("ids", lambda i: i.contains(F.lit(venue_id))))
        return self.works.join(self.venues.where(has).select("venue_key"), "venue_key", "left_semi")

    def articles_in_journal(self, venue_id: str) -> DataFrame:
        return self.publications_in_venue(venue_id).where(F.col("type") == "journal-article")

    def articles_in_volume(self, venue_id: str, volume: str | int) -> DataFrame:
        return self.articles_in_journal(venue_id).where(F.col("volume") == str(volume))

    def articles_in_issue(self, venue_id: str, volume: str | int, issue: str | int) -> DataFrame:
        return self.articles_in_volume(venue_id, volume).where(F.col("issue") == str(issue))

    def citation_counts(self) -> DataFrame:
        """Works that cite each DOI ``(id, citation_count)``."""
        return (self.works.select(F.explode("cites").alias("id")).groupBy("id")
                .agg(F.count(F.lit(1)).alias("citation_count")))

    def most_cited_publications(self) -> DataFrame:
        return self.works.join(top_with_ties(self.citation_counts(), "citation_count"), "id")

    # Venues, people and organizations ----------------------------------------

    def most_cited_venues(self) -> DataFrame:
        placed = self.works.where("venue_key is not null").select("id", "venue_key")
        counts = (self.citation_counts().join(placed, "id").groupBy("venue_key")
                  .agg(F.sum("citation_count").alias("citation_count")))
        return self.venues.join(top_with_ties(counts, "citation_count"), "venue_key")

    def venues_by_publisher(self, publisher_id: str) -> DataFrame:
        return self.venues.where(F.array_contains("publishers", publisher_id))

    def proceedings_by_event(self, text: str) -> DataFrame:
        return self.venues.where((F.col("venue_type") == "proceedings") & contains_ignoring_case("event", text))

    def publication_authors(self, doi: str) -> DataFrame:
        authors = self.works.where(F.col("id") == doi).select(F.explode("authors").alias("id")).distinct()
        return authors.join(self.people, "id", "left")

    def publishers_of_publications(self, dois: Iterable[str]) -> DataFrame:
        named = self.works.where(F.col("id").isin(*dois)).select(F.explode("publishers").alias("id")).distinct()
        return named.join(self.organizations, "id", "left")


def answers(library: Library, *, year: int = 2016, orcid: str = "0000-0009-9000-0003", publisher_id: str = "crossref:1259",
            venue_id: str = "issn:2999-0001", volume: str = "1", issue: str = "1", event: str = "web",
            doi: str = "doi:10.97007/classic.3", name: str = "mar") -> DataFrame:
    """All 13 catalog queries at once: ``(query, id, name, links)``, one row per query and entity it finds.

    ``name`` is a title, a family name or an organization's name; ``links``
    holds a work's authors in order or a venue's identifiers.
    """
    nothing = F.array().cast("array<string>")
    works = {
        "publications_in_year": library.publications_in_year(year),
        "publications_by_author_id": library.publications_by_author_id(orcid),
        "most_cited_publications": library.most_cited_publications(),
        "publications_in_venue": library.publications_in_venue(venue_id),
        "articles_in_journal": library.articles_in_journal(venue_id),
        "articles_in_volume": library.articles_in_volume(venue_id, volume),
        "articles_in_issue": library.articles_in_issue(venue_id, volume, issue),
        "publications_by_author_name": library.publications_by_author_name(name),
    }
    venues = {
        "most_cited_venues": library.most_cited_venues(),
        "venues_by_publisher": library.venues_by_publisher(publisher_id),
        "proceedings_by_event": library.proceedings_by_event(event),
    }
    rows = [df.select(F.lit(query).alias("query"), "id", F.col("title").alias("name"), F.col("authors").alias("links"))
            for query, df in works.items()]
    rows += [df.select(F.lit(query).alias("query"), F.col("venue_key").alias("id"), F.col("title").alias("name"),
                       F.col("ids").alias("links")) for query, df in venues.items()]
    rows.append(library.publication_authors(doi).select(
        F.lit("publication_authors").alias("query"), "id", F.col("family_name").alias("name"), nothing.alias("links")))
    rows.append(library.publishers_of_publications([doi]).select(
        F.lit("publishers_of_publications").alias("query"), "id", "name", nothing.alias("links")))
    return reduce(DataFrame.unionByName, rows)
