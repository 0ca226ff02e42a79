"""Every catalog job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from biblioflow.plans import catalog_jobs as cj
from biblioflow.plans import graph_jobs as gj
from biblioflow.plans import reference_sql as ref
from tests.conftest import data_dir
from tests.support import assert_same_rows, duckdb_over

CASES = {
    "load_publication_records": (cj.load_publication_records, ref.LOAD_PUBLICATION_RECORDS_SQL),
    "quarantine_publication_rows": (cj.quarantine_publication_rows, ref.QUARANTINED_ROWS_SQL),
    "load_author_blocks": (cj.load_author_blocks, ref.LOAD_AUTHOR_BLOCKS_SQL),
    "load_venue_id_blocks": (cj.load_venue_id_blocks, ref.LOAD_VENUE_ID_BLOCKS_SQL),
    "load_reference_blocks": (cj.load_reference_blocks, ref.LOAD_REFERENCE_BLOCKS_SQL),
    "load_publisher_blocks": (cj.load_publisher_blocks, ref.LOAD_PUBLISHER_BLOCKS_SQL),
    "resolve_venues": (cj.resolve_venues, ref.RESOLVED_VENUES_SQL),
    "publication_entities": (cj.publication_entities, ref.PUBLICATION_ENTITIES_SQL),
    "venue_entities": (cj.venue_entities, ref.VENUE_ENTITIES_SQL),
    "person_entities": (cj.person_entities, ref.PERSON_ENTITIES_SQL),
    "organization_entities": (cj.organization_entities, ref.ORGANIZATION_ENTITIES_SQL),
    "author_lists": (cj.author_lists, ref.AUTHOR_LISTS_SQL),
    "reference_lists": (cj.reference_lists, ref.REFERENCE_LISTS_SQL),
    "citation_counts": (cj.citation_counts, ref.CITATION_COUNTS_SQL),
    "venue_citation_counts": (cj.venue_citation_counts, ref.VENUE_CITATION_COUNTS_SQL),
    "citation_stubs": (cj.citation_stubs, ref.CITATION_STUBS_SQL),
    "group_venues_by_ids": (cj.group_venues_by_ids, ref.GROUPED_VENUE_ID_SETS_SQL),
    "publications_in_year": (cj.publications_in_year, ref.PUBLICATIONS_IN_YEAR_SQL),
    "publications_by_author_id": (cj.publications_by_author_id,
                                  ref.PUBLICATIONS_BY_AUTHOR_ID_SQL),
    "most_cited_publications": (cj.most_cited_publications, ref.MOST_CITED_PUBLICATIONS_SQL),
    "most_cited_venues": (cj.most_cited_venues, ref.MOST_CITED_VENUES_SQL),
    "venues_by_publisher": (cj.venues_by_publisher, ref.VENUES_BY_PUBLISHER_SQL),
    "publications_in_venue": (cj.publications_in_venue, ref.PUBLICATIONS_IN_VENUE_SQL),
    "articles_in_journal": (cj.articles_in_journal, ref.ARTICLES_IN_JOURNAL_SQL),
    "articles_in_volume": (cj.articles_in_volume, ref.ARTICLES_IN_VOLUME_SQL),
    "articles_in_issue": (cj.articles_in_issue, ref.ARTICLES_IN_ISSUE_SQL),
    "proceedings_by_event": (cj.proceedings_by_event, ref.PROCEEDINGS_BY_EVENT_SQL),
    "publication_authors": (cj.publication_authors, ref.PUBLICATION_AUTHORS_SQL),
    "publications_by_author_name": (cj.publications_by_author_name,
                                    ref.PUBLICATIONS_BY_AUTHOR_NAME_SQL),
    "publishers_of_publications": (cj.publishers_of_publications,
                                   ref.PUBLISHERS_OF_PUBLICATIONS_SQL),
    "publications_by_type": (cj.publications_by_type, ref.PUBLICATIONS_BY_TYPE_SQL),
    "publications_by_venue_type": (cj.publications_by_venue_type,
                                   ref.PUBLICATIONS_BY_VENUE_TYPE_SQL),
    "publication_venue_links": (cj.publication_venue_links, ref.PUBLICATION_VENUE_LINKS_SQL),
    "distinct_publishers": (cj.distinct_publishers, ref.DISTINCT_PUBLISHERS_SQL),
    "publications_by_doi_list": (cj.publications_by_doi_list, ref.PUBLICATIONS_BY_DOI_LIST_SQL),
    "self_citations": (cj.self_citations, ref.SELF_CITATIONS_SQL),
    "cited_without_record": (cj.cited_without_record, ref.CITED_WITHOUT_RECORD_SQL),
    "publications_without_authors": (cj.publications_without_authors,
                                     ref.PUBLICATIONS_WITHOUT_AUTHORS_SQL),
    "cited_publications": (cj.cited_publications, ref.CITED_PUBLICATIONS_SQL),
    "route_upload_files": (cj.route_upload_files, ref.ROUTED_UPLOAD_FILES_SQL),
    "duplicate_upload_lines": (cj.duplicate_upload_lines, ref.DUPLICATE_UPLOAD_LINES_SQL),
    "conflicting_attributes": (cj.conflicting_attributes, ref.CONFLICTING_ATTRIBUTES_SQL),
    "new_entities_in_batch": (cj.new_entities_in_batch, ref.NEW_ENTITIES_IN_BATCH_SQL),
    "assign_surrogate_ids": (cj.assign_surrogate_ids, ref.SURROGATE_IDS_SQL),
    "authorships": (cj.authorships, ref.AUTHORSHIPS_SQL),
    "venue_authorships": (cj.venue_authorships, ref.VENUE_AUTHORSHIPS_SQL),
    "align_metadata": (cj.align_metadata, ref.ALIGNED_METADATA_SQL),
    "entity_counts": (cj.entity_counts, ref.ENTITY_COUNTS_SQL),
    "journal_articles_by_venue": (cj.journal_articles_by_venue,
                                  ref.JOURNAL_ARTICLES_BY_VENUE_SQL),
    "author_bibliography": (cj.author_bibliography, ref.AUTHOR_BIBLIOGRAPHY_SQL),
    "venue_report": (cj.venue_report, ref.VENUE_REPORT_SQL),
    "multi_publisher_venues": (cj.multi_publisher_venues, ref.MULTI_PUBLISHER_VENUES_SQL),
    "load_csv_only_catalog": (cj.load_csv_only_catalog, ref.CSV_ONLY_CATALOG_SQL),
    "publication_iris": (gj.publication_iris, ref.PUBLICATION_IRIS_SQL),
    "publication_venue_records": (cj.publication_venue_records,
                                  ref.PUBLICATION_VENUE_RECORDS_SQL),
    "venue_publisher_records": (cj.venue_publisher_records, ref.VENUE_PUBLISHER_RECORDS_SQL),
    "publication_author_people": (cj.publication_author_people,
                                  ref.PUBLICATION_AUTHOR_PEOPLE_SQL),
    "citation_hops": (cj.citation_hops, ref.CITATION_HOPS_SQL),
    "append_triples_batch": (gj.append_triples_batch, ref.GRAPH_TRIPLE_SET_SQL),
    "triples_to_catalog": (gj.triples_to_catalog, ref.TRIPLES_TO_CATALOG_SQL),
    "graph_publications_in_year": (gj.graph_publications_in_year,
                                   ref.GRAPH_PUBLICATIONS_IN_YEAR_SQL),
    "graph_publication_titles": (gj.graph_publication_titles, ref.GRAPH_PUBLICATION_TITLES_SQL),
    "graph_entity_counts": (gj.graph_entity_counts, ref.GRAPH_ENTITY_COUNTS_SQL),
    "federate_catalogs": (gj.federate_catalogs, ref.FEDERATED_CATALOGS_SQL),
    "federated_most_cited_publications": (gj.federated_most_cited_publications,
                                          ref.FEDERATED_MOST_CITED_PUBLICATIONS_SQL),
    "upsert_catalog_batch": (gj.upsert_catalog_batch, ref.UPSERTED_PUBLICATIONS_SQL),
    "author_h_index": (cj.author_h_index, ref.AUTHOR_H_INDEX_SQL),
    "build_triple_store": (gj.build_triple_store, ref.CATALOG_TRIPLES_SQL),
    "journal_impact_factor": (cj.journal_impact_factor, ref.JOURNAL_IMPACT_FACTOR_SQL),
    "coauthor_network": (cj.coauthor_network, ref.COAUTHOR_NETWORK_SQL),
    "resolve_missing_orcids": (cj.resolve_missing_orcids, ref.RESOLVED_ORCIDS_SQL),
    "publications_per_year": (cj.publications_per_year, ref.PUBLICATIONS_PER_YEAR_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duckdb_over(root), sql)
