"""The catalog: canonical tables derived lazily from upload tables.

A ``Catalog`` holds only lazy DataFrame plans. Nothing runs until an action,
so every query built on a catalog is one Catalyst plan that reads just the
columns it needs.

``Catalog.restrict(dois)`` gives the catalog of a few publications: it
semi-joins each upload table to the DOIs *before* any explode or merge, so a
selective query enriches only its matches instead of the whole catalog.
Lookups that depend on other publications (the venue of an identifier set,
the set of cited DOIs) still come from the whole catalog.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.text import clean
from biblioflow.operators import loading
from biblioflow.session import write_table
from biblioflow.sources.tables import UploadTables

#: Up to this many DOIs are sent to every task that looks works up; more are worth shuffling the uploads for.
MAX_BROADCAST_DOIS = 1 << 21


class Catalog:
    """Canonical tables of one source of publication metadata."""

    def __init__(self, uploads: UploadTables, *, parent: "Catalog | None" = None,
                 dois: DataFrame | None = None):
        self.uploads = uploads
        self._parent = parent
        self._dois = dois

    @property
    def spark(self):
        return self.uploads.pub_rows.sparkSession

    # Canonical tables -------------------------------------------------

    @cached_property
    def publications(self) -> DataFrame:
        """Merged publication records (one per DOI with a CSV row)."""
        return loading.load_publication_records(self.uploads.pub_rows)

    @cached_property
    def authors(self) -> DataFrame:
        """Authorships ``(doi, orcid, batch, pos, given_name, family_name)``."""
        return loading.load_author_blocks(self.uploads.author_blocks)

    @cached_property
    def venue_ids(self) -> DataFrame:
        """DOI to venue identifier links ``(doi, venue_id, batch, pos)``."""
        return loading.load_venue_id_blocks(self.uploads.venue_id_blocks)

    @cached_property
    def reference_lists(self) -> DataFrame:
        """Per citing DOI, its sorted distinct cited DOIs ``(doi, cites)``."""
        return loading.reference_lists_from_blocks(self.uploads.reference_blocks)

    @cached_property
    def references(self) -> DataFrame:
        """Citation edges ``(citing_doi, cited_doi)``; null cited DOI: cites nothing."""
        return loading.edges_from_reference_lists(self.reference_lists)

    @cached_property
    def publishers(self) -> DataFrame:
        """Publishers ``(publisher_id, name)``."""
        return loading.load_publisher_blocks(self.uploads.publisher_blocks)

    @cached_property
    def people(self) -> DataFrame:
        """People ``(id, given_name, family_name)``, one per ORCID."""
        return loading.load_people(self.uploads.author_blocks)

    def people_of(self, orcids: DataFrame) -> DataFrame:
        """The people of the given ORCIDs (column ``orcid``) only."""
        return loading.load_people(self.uploads.author_blocks, orcids)

    @cached_property
    def author_dois(self) -> DataFrame:
        """DOIs that have an authors block entry, even an empty one."""
        return loading.block_dois(self.uploads.author_blocks)

    @cached_property
    def venue_id_dois(self) -> DataFrame:
        """DOIs that have a venue identifier block entry, even an empty one."""
        return loading.block_dois(self.uploads.venue_id_blocks)

    @cached_property
    def citations(self) -> DataFrame:
        """Citation edges with a cited DOI."""
        return self.references.where(F.col("cited_doi").isNotNull())

    @cached_property
    def cited_dois(self) -> DataFrame:
        """Distinct cited DOIs.

        In a restricted catalog: those of its DOIs that anything cites. The
        raw reference lists are scanned whole (any work may cite them) but
        filtered to the catalog's DOIs before the de-duplicating shuffle.
        """
        if self._parent is not None:
            cited = (self._parent.uploads.reference_blocks
                     .where(clean("doi").isNotNull())
                     .select(F.explode("cites").alias("c"))
                     .select(clean("c").alias("doi")))
            return cited.join(self._dois, "doi", "left_semi").distinct()
        return self.citations.select(F.col("cited_doi").alias("doi")).distinct()

    @cached_property
    def title_by_id_set(self) -> DataFrame:
        """Smallest venue title among DOIs with the same identifier set ``(ids, set_title)``.

        In a restricted catalog only the identifier sets of its own DOIs
        without a venue title, which alone need one, are looked up, over the DOIs of the whole catalog that share one of those
        identifiers; the rest of the catalog is never merged.
        """
        from biblioflow.operators.venues import titles_by_id_set, titles_for_sets, venue_id_sets

        if self._parent is not None:
            titled = self.publications.where(F.col("publication_venue").isNotNull()).select(F.col("id").alias("doi"))
            wanted = venue_id_sets(self).join(titled, "doi", "left_anti").select("ids").distinct()
            return titles_for_sets(self._parent, wanted)
        return titles_by_id_set(self)

    # Restriction ------------------------------------------------------

    def restrict(self, dois: DataFrame) -> "Catalog":
        """The catalog of the given DOIs (a DataFrame with a ``doi`` column).

        The distinct keys are computed once and written: every upload table
        is semi-joined to them, and each of those joins would otherwise re-run
        the plan that found them. A key set of moderate size is broadcast, so
        that only the matching rows of the uploads are shuffled.
        """
        keys = write_table(dois.select("doi").where(F.col("doi").isNotNull()).distinct(), "dois")
        if keys.count() <= MAX_BROADCAST_DOIS:
            keys = F.broadcast(keys)
        u = self.uploads

        def on(df: DataFrame, column: str) -> DataFrame:
            return df.join(keys, clean(df[column]) == keys["doi"], "left_semi")

        restricted = UploadTables(
            pub_rows=on(u.pub_rows, "id"),
            author_blocks=on(u.author_blocks, "doi"),
            venue_id_blocks=on(u.venue_id_blocks, "doi"),
            reference_blocks=on(u.reference_blocks, "doi"),
            publisher_blocks=u.publisher_blocks,
        )
        root = self._parent if self._parent is not None else self
        return type(self)(restricted, parent=root, dois=keys)
