"""Plans stay in the JVM: no row-at-a-time Python and no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from biblioflow.plans import catalog_jobs as cj
from biblioflow.plans import graph_jobs as gj
from tests.conftest import data_dir

LAZY_JOBS = [
    cj.quarantine_publication_rows, cj.resolve_venues, cj.group_venues_by_ids,
    cj.venue_entities, cj.person_entities, cj.organization_entities, cj.author_lists,
    cj.reference_lists, cj.citation_counts, cj.venue_citation_counts, cj.self_citations,
    cj.cited_without_record, cj.publications_without_authors, cj.distinct_publishers,
    cj.publication_venue_links, cj.publications_in_year, cj.publications_by_author_id,
    cj.most_cited_publications, cj.most_cited_venues, cj.venues_by_publisher,
    cj.publications_in_venue, cj.articles_in_issue, cj.proceedings_by_event,
    cj.publication_authors, cj.publications_by_author_name, cj.publishers_of_publications,
    cj.publications_by_doi_list, cj.publication_author_people, cj.cited_publications,
    cj.publication_venue_records, cj.venue_publisher_records, cj.route_upload_files,
    cj.duplicate_upload_lines, cj.conflicting_attributes, cj.new_entities_in_batch,
    cj.venue_authorships, cj.align_metadata, cj.entity_counts, cj.journal_articles_by_venue,
    cj.author_bibliography, cj.venue_report, cj.multi_publisher_venues,
    cj.load_csv_only_catalog, cj.approx_entity_counts, gj.publication_iris,
    gj.triples_to_catalog, gj.graph_publication_titles, gj.graph_entity_counts,
    gj.graph_pattern_match, gj.federate_catalogs, gj.federated_most_cited_publications,
    gj.federated_most_cited_venues,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, job):
    df = job(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert not [f for f in FORBIDDEN if f in plan], plan[:2000]
