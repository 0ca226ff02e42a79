"""Reference SQL (DuckDB dialect) stating what the catalog queries return.

Each constant is a complete query over views named after the upload tables
(``pub_rows``, ``author_blocks``, ``venue_id_blocks``, ``reference_blocks``,
``publisher_blocks``). They restate the cleaning, merge and resolution rules
in plain SQL, written independently of the DataFrame code, so tests can
compare the two. Parameterised queries use the default parameters of
``biblioflow.plans.catalog_jobs``.
"""

from __future__ import annotations

# Outer white space, as in ``str.strip()``.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"


def _clean(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _first(col: str) -> str:
    return (f"(list({col} ORDER BY batch, {col}) FILTER (WHERE {col} IS NOT NULL))[1] "
            f"AS {col}")


_ATTRS = ("title", "type", "publication_year", "issue", "volume", "chapter",
          "publication_venue", "venue_type", "publisher", "event")

CATALOG_CTES = f"""
WITH
clean_rows AS (
  SELECT {_clean('id')} AS id, {_clean('title')} AS title,
         CASE WHEN lower({_clean('type')}) IN ('journal-article', 'book-chapter',
              'proceedings-paper') THEN lower({_clean('type')}) END AS type,
         CASE WHEN regexp_full_match({_clean('publication_year')}, '[0-9]+')
              THEN TRY_CAST({_clean('publication_year')} AS INTEGER) END AS publication_year,
         {_clean('issue')} AS issue, {_clean('volume')} AS volume,
         {_clean('chapter')} AS chapter, {_clean('publication_venue')} AS publication_venue,
         CASE WHEN lower({_clean('venue_type')}) IN ('journal', 'book', 'proceedings')
              THEN lower({_clean('venue_type')}) END AS venue_type,
         {_clean('publisher')} AS publisher, {_clean('event')} AS event, batch
  FROM pub_rows
),
publications AS (
  SELECT id, {', '.join(_first(a) for a in _ATTRS)}, min(batch) AS first_batch
  FROM clean_rows WHERE id IS NOT NULL GROUP BY id
),
author_entries AS (
  SELECT {_clean('doi')} AS doi, batch, pos, {_clean('a.orcid')} AS orcid,
         {_clean('a.given')} AS given_name, {_clean('a.family')} AS family_name
  FROM (SELECT doi, batch, unnest(authors) AS a,
               generate_subscripts(authors, 1) - 1 AS pos FROM author_blocks)
),
authors AS (
  SELECT doi, orcid, batch, pos, given_name, family_name FROM (
    SELECT *, row_number() OVER (PARTITION BY doi, orcid ORDER BY batch, pos,
           given_name NULLS FIRST, family_name NULLS FIRST) AS rn
    FROM author_entries WHERE doi IS NOT NULL AND orcid IS NOT NULL) WHERE rn = 1
),
venue_entries AS (
  SELECT {_clean('doi')} AS doi, batch, pos, {_clean('v')} AS venue_id
  FROM (SELECT doi, batch, unnest(venue_ids) AS v,
               generate_subscripts(venue_ids, 1) - 1 AS pos FROM venue_id_blocks)
),
venue_ids AS (
  SELECT doi, venue_id, batch, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY doi, venue_id ORDER BY batch, pos) AS rn
    FROM venue_entries WHERE doi IS NOT NULL AND venue_id IS NOT NULL) WHERE rn = 1
),
citing_dois AS (
  SELECT DISTINCT {_clean('doi')} AS doi FROM reference_blocks
  WHERE {_clean('doi')} IS NOT NULL
),
edges AS (
  SELECT DISTINCT citing_doi, cited_doi FROM (
    SELECT {_clean('doi')} AS citing_doi, {_clean('c')} AS cited_doi
    FROM (SELECT doi, unnest(cites) AS c FROM reference_blocks))
  WHERE citing_doi IS NOT NULL AND cited_doi IS NOT NULL
),
refs AS (
  SELECT citing_doi, cited_doi FROM edges
  UNION ALL
  SELECT doi, NULL FROM citing_dois WHERE doi NOT IN (SELECT citing_doi FROM edges)
),
publishers AS (
  SELECT publisher_id,
         (list(name ORDER BY batch, name) FILTER (WHERE name IS NOT NULL))[1] AS name
  FROM (SELECT coalesce({_clean('id')}, {_clean('map_key')}) AS publisher_id,
               {_clean('name')} AS name, batch FROM publisher_blocks)
  WHERE publisher_id IS NOT NULL GROUP BY publisher_id
),
author_dois AS (
  SELECT DISTINCT {_clean('doi')} AS doi FROM author_blocks WHERE {_clean('doi')} IS NOT NULL
),
venue_dois AS (
  SELECT DISTINCT {_clean('doi')} AS doi FROM venue_id_blocks
  WHERE {_clean('doi')} IS NOT NULL
),
universe AS (
  SELECT id FROM publications UNION SELECT doi FROM author_dois
  UNION SELECT doi FROM venue_dois UNION SELECT doi FROM citing_dois
  UNION SELECT cited_doi FROM edges
),
id_sets AS (
  SELECT doi, list_sort(list(DISTINCT venue_id)) AS ids FROM venue_ids GROUP BY doi
),
set_titles AS (
  SELECT s.ids, min(p.publication_venue) AS set_title
  FROM id_sets s JOIN publications p ON p.id = s.doi
  WHERE p.publication_venue IS NOT NULL GROUP BY s.ids
),
resolved AS (
  SELECT * FROM (
    SELECT coalesce(p.id, s.doi) AS doi,
           CASE WHEN p.publication_venue IS NOT NULL THEN 'title:' || p.publication_venue
                WHEN t.set_title IS NOT NULL THEN 'title:' || t.set_title
                WHEN s.ids IS NOT NULL THEN 'ids:' || array_to_string(s.ids, ',') END
             AS venue_key,
           s.ids, p.venue_type, p.publisher, p.event
    FROM publications p FULL JOIN id_sets s ON p.id = s.doi
    LEFT JOIN set_titles t ON t.ids = s.ids)
  WHERE venue_key IS NOT NULL
),
author_lists AS (
  SELECT doi, list(orcid ORDER BY pos, orcid) AS authors FROM authors GROUP BY doi
),
cite_lists AS (
  SELECT d.doi, coalesce(list(e.cited_doi ORDER BY e.cited_doi)
                         FILTER (WHERE e.cited_doi IS NOT NULL), []::VARCHAR[]) AS cites
  FROM citing_dois d LEFT JOIN edges e ON e.citing_doi = d.doi GROUP BY d.doi
),
publication_entities AS (
  SELECT u.id, p.title, p.type, p.publication_year, p.issue, p.volume, p.chapter,
         r.venue_key,
         CASE WHEN starts_with(r.venue_key, 'title:') THEN substr(r.venue_key, 7) END
           AS publication_venue,
         coalesce(a.authors, []::VARCHAR[]) AS authors,
         coalesce(c.cites, []::VARCHAR[]) AS cites
  FROM universe u LEFT JOIN publications p ON p.id = u.id
  LEFT JOIN resolved r ON r.doi = u.id
  LEFT JOIN author_lists a ON a.doi = u.id
  LEFT JOIN cite_lists c ON c.doi = u.id
),
venue_entities AS (
  SELECT venue_key,
         coalesce(list_sort(list_distinct(flatten(list(ids) FILTER (WHERE ids IS NOT NULL)))),
                  []::VARCHAR[]) AS ids,
         CASE WHEN starts_with(venue_key, 'title:') THEN substr(venue_key, 7) END AS title,
         min(venue_type) AS venue_type,
         coalesce(list_sort(list(DISTINCT publisher) FILTER (WHERE publisher IS NOT NULL)),
                  []::VARCHAR[]) AS publishers,
         min(event) AS event
  FROM resolved GROUP BY venue_key
),
citation_counts AS (
  SELECT cited_doi AS doi, count(*) AS citation_count FROM edges GROUP BY cited_doi
),
person_entities AS (
  SELECT orcid AS id, (list(struct_pack(g := given_name, f := family_name)
         ORDER BY batch, given_name NULLS FIRST, family_name NULLS FIRST)
         FILTER (WHERE given_name IS NOT NULL OR family_name IS NOT NULL))[1] AS n
  FROM author_entries WHERE orcid IS NOT NULL GROUP BY orcid
)
"""

_ENTITY_COLS = ("id, title, type, publication_year, issue, volume, chapter, venue_key, "
                "publication_venue, authors, cites")

LOAD_PUBLICATION_RECORDS_SQL = CATALOG_CTES + """
SELECT id, title, type, publication_year, issue, volume, chapter, publication_venue,
       venue_type, publisher, event, first_batch FROM publications"""

QUARANTINED_ROWS_SQL = f"""
SELECT file_id, batch, received_at, title, 'missing id' AS reason
FROM (SELECT DISTINCT * FROM pub_rows) WHERE {_clean('id')} IS NULL"""

LOAD_AUTHOR_BLOCKS_SQL = CATALOG_CTES + "SELECT * FROM authors"
LOAD_VENUE_ID_BLOCKS_SQL = CATALOG_CTES + "SELECT * FROM venue_ids"
LOAD_REFERENCE_BLOCKS_SQL = CATALOG_CTES + "SELECT * FROM refs"
LOAD_PUBLISHER_BLOCKS_SQL = CATALOG_CTES + "SELECT * FROM publishers"
RESOLVED_VENUES_SQL = CATALOG_CTES + "SELECT doi, venue_key FROM resolved"
PUBLICATION_ENTITIES_SQL = CATALOG_CTES + "SELECT * FROM publication_entities"
VENUE_ENTITIES_SQL = CATALOG_CTES + "SELECT * FROM venue_entities"
PERSON_ENTITIES_SQL = CATALOG_CTES + """
SELECT id, n.g AS given_name, n.f AS family_name FROM person_entities"""
ORGANIZATION_ENTITIES_SQL = CATALOG_CTES + """
SELECT coalesce(r.id, b.publisher_id) AS id, b.name
FROM (SELECT DISTINCT publisher AS id FROM publications WHERE publisher IS NOT NULL) r
FULL JOIN publishers b ON b.publisher_id = r.id"""
AUTHOR_LISTS_SQL = CATALOG_CTES + """
SELECT doi, authors, CAST(len(authors) AS INTEGER) AS n_authors FROM author_lists"""
REFERENCE_LISTS_SQL = CATALOG_CTES + "SELECT doi, cites FROM cite_lists"
CITATION_COUNTS_SQL = CATALOG_CTES + "SELECT * FROM citation_counts"
VENUE_CITATION_COUNTS_SQL = CATALOG_CTES + """
SELECT r.venue_key, sum(c.citation_count) AS citation_count
FROM citation_counts c JOIN resolved r ON r.doi = c.doi GROUP BY r.venue_key"""
CITATION_STUBS_SQL = CATALOG_CTES + """
SELECT doi, citation_count AS citing_works FROM citation_counts
WHERE doi NOT IN (SELECT id FROM publications UNION SELECT doi FROM author_dois
                  UNION SELECT doi FROM venue_dois UNION SELECT doi FROM citing_dois)"""
GROUPED_VENUE_ID_SETS_SQL = CATALOG_CTES + """
SELECT ids, list(doi ORDER BY doi) AS dois, count(*) AS n_dois FROM id_sets GROUP BY ids"""

PUBLICATIONS_IN_YEAR_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities WHERE publication_year = 2020"""
PUBLICATIONS_BY_AUTHOR_ID_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities
WHERE list_contains(authors, '0000-9100-0000-0001')"""
MOST_CITED_PUBLICATIONS_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS}, c.citation_count
FROM publication_entities e JOIN citation_counts c ON c.doi = e.id
WHERE c.citation_count = (SELECT max(citation_count) FROM citation_counts)"""
MOST_CITED_VENUES_SQL = CATALOG_CTES + """,
vc AS (SELECT r.venue_key, sum(c.citation_count) AS citation_count
       FROM citation_counts c JOIN resolved r ON r.doi = c.doi GROUP BY r.venue_key)
SELECT v.*, vc.citation_count FROM venue_entities v JOIN vc USING (venue_key)
WHERE vc.citation_count = (SELECT max(citation_count) FROM vc)"""
VENUES_BY_PUBLISHER_SQL = CATALOG_CTES + """
SELECT * FROM venue_entities WHERE list_contains(publishers, 'crossref:1259')"""
PUBLICATIONS_IN_VENUE_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities WHERE venue_key IN
  (SELECT venue_key FROM venue_entities WHERE list_contains(ids, 'issn:2999-0001'))"""
ARTICLES_IN_JOURNAL_SQL = PUBLICATIONS_IN_VENUE_SQL + " AND type = 'journal-article'"
ARTICLES_IN_VOLUME_SQL = ARTICLES_IN_JOURNAL_SQL + " AND volume = '1'"
ARTICLES_IN_ISSUE_SQL = ARTICLES_IN_VOLUME_SQL + " AND issue = '4'"
PROCEEDINGS_BY_EVENT_SQL = CATALOG_CTES + """
SELECT * FROM venue_entities WHERE venue_type = 'proceedings' AND event IS NOT NULL
  AND contains(lower(event), 'web')"""
PUBLICATION_AUTHORS_SQL = CATALOG_CTES + """
SELECT id, n.g AS given_name, n.f AS family_name FROM person_entities
WHERE id IN (SELECT orcid FROM authors WHERE doi = 'doi:10.97007/classic.0')"""
PUBLICATIONS_BY_AUTHOR_NAME_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities WHERE id IN (
  SELECT a.doi FROM authors a JOIN person_entities p ON p.id = a.orcid
  WHERE contains(lower(p.n.g), 'lok') OR contains(lower(p.n.f), 'lok'))"""
PUBLISHERS_OF_PUBLICATIONS_SQL = CATALOG_CTES + """
SELECT DISTINCT p.publisher AS id, b.name FROM publications p
LEFT JOIN publishers b ON b.publisher_id = p.publisher
WHERE p.id IN ('doi:10.97007/classic.0', 'doi:10.97007/classic.1',
               'doi:10.97007/classic.2', 'doi:10.97000/unknown')
  AND p.publisher IS NOT NULL"""
PUBLICATIONS_BY_TYPE_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities WHERE type = 'journal-article'"""
PUBLICATIONS_BY_VENUE_TYPE_SQL = LOAD_PUBLICATION_RECORDS_SQL + """
WHERE venue_type = 'proceedings'"""
PUBLICATION_VENUE_LINKS_SQL = CATALOG_CTES + """
SELECT id AS doi, publication_venue AS venue_title, venue_type, publisher FROM publications
WHERE publication_venue IS NOT NULL"""
DISTINCT_PUBLISHERS_SQL = CATALOG_CTES + """
SELECT publisher AS publisher_id, count(*) AS publications FROM publications
WHERE publisher IS NOT NULL GROUP BY publisher"""
PUBLICATIONS_BY_DOI_LIST_SQL = CATALOG_CTES + f"""
SELECT {_ENTITY_COLS} FROM publication_entities WHERE id IN (SELECT cited_doi FROM edges)"""
SELF_CITATIONS_SQL = CATALOG_CTES + """
SELECT citing_doi AS doi FROM edges WHERE citing_doi = cited_doi"""
CITED_WITHOUT_RECORD_SQL = CATALOG_CTES + """
SELECT doi, citation_count AS citing_works FROM citation_counts
WHERE doi NOT IN (SELECT id FROM publications)"""
PUBLICATIONS_WITHOUT_AUTHORS_SQL = CATALOG_CTES + """
SELECT id, title, first_batch FROM publications WHERE id NOT IN (SELECT doi FROM authors)"""
CITED_PUBLICATIONS_SQL = CATALOG_CTES + f"""
SELECT c.id AS citing_id, e.* FROM
  (SELECT id, unnest(cites) AS cited FROM publication_entities WHERE publication_year = 2020) c
JOIN publication_entities e ON e.id = c.cited"""

UPSERTED_PUBLICATIONS_SQL = LOAD_PUBLICATION_RECORDS_SQL

ROUTED_UPLOAD_FILES_SQL = """
WITH pub AS (SELECT file_id, count(*) AS n FROM pub_rows GROUP BY file_id),
meta AS (SELECT file_id, count(*) AS n FROM (
  SELECT file_id FROM author_blocks UNION ALL SELECT file_id FROM venue_id_blocks
  UNION ALL SELECT file_id FROM reference_blocks UNION ALL SELECT file_id FROM publisher_blocks)
  GROUP BY file_id)
SELECT f.file_id, f.path, f.batch,
       CASE WHEN lower(f.path) LIKE '%.csv' THEN 'publications'
            WHEN lower(f.path) LIKE '%.json' THEN 'metadata' ELSE 'rejected' END AS kind,
       CASE WHEN lower(f.path) LIKE '%.csv' THEN coalesce(pub.n, 0)
            WHEN lower(f.path) LIKE '%.json' THEN coalesce(meta.n, 0) ELSE 0 END AS rows
FROM upload_files f LEFT JOIN pub USING (file_id) LEFT JOIN meta USING (file_id)"""

DUPLICATE_UPLOAD_LINES_SQL = """
SELECT id, batch, file_id, count(*) AS copies FROM pub_rows
GROUP BY id, title, type, publication_year, issue, volume, chapter, publication_venue,
         venue_type, publisher, event, batch, file_id, received_at
HAVING count(*) > 1"""

CONFLICTING_ATTRIBUTES_SQL = CATALOG_CTES + f""",
valued AS (
  SELECT id, attribute, value FROM (
    UNPIVOT (SELECT id, {', '.join(f'CAST({a} AS VARCHAR) AS {a}' for a in _ATTRS)}
             FROM clean_rows WHERE id IS NOT NULL)
    ON {', '.join(_ATTRS)} INTO NAME attribute VALUE value)),
kept AS (
  SELECT id, attribute, value AS kept FROM (
    UNPIVOT (SELECT id, {', '.join(f'CAST({a} AS VARCHAR) AS {a}' for a in _ATTRS)}
             FROM publications)
    ON {', '.join(_ATTRS)} INTO NAME attribute VALUE value))
SELECT v.id AS doi, v.attribute, list_sort(list(DISTINCT v.value)) AS "values", k.kept
FROM valued v LEFT JOIN kept k USING (id, attribute)
GROUP BY v.id, v.attribute, k.kept HAVING count(DISTINCT v.value) >= 2"""

NEW_ENTITIES_IN_BATCH_SQL = CATALOG_CTES + """
SELECT 'publication' AS kind, id AS key FROM clean_rows WHERE id IS NOT NULL
GROUP BY id HAVING min(batch) = 6
UNION ALL
SELECT 'person', orcid FROM author_entries WHERE orcid IS NOT NULL
GROUP BY orcid HAVING min(batch) = 6
UNION ALL
SELECT 'publisher', publisher_id FROM (
  SELECT coalesce(""" + _clean("id") + ", " + _clean("map_key") + """) AS publisher_id, batch
  FROM publisher_blocks) WHERE publisher_id IS NOT NULL
GROUP BY publisher_id HAVING min(batch) = 6"""

SURROGATE_IDS_SQL = CATALOG_CTES + """
SELECT id, row_number() OVER (ORDER BY first_batch, id) - 1 AS surrogate_id FROM publications"""

AUTHORSHIPS_SQL = CATALOG_CTES + """,
numbers AS (SELECT id, row_number() OVER (ORDER BY first_batch, id) - 1 AS surrogate_id
            FROM publications)
SELECT a.doi, a.orcid, a.pos, n.surrogate_id FROM authors a JOIN numbers n ON n.id = a.doi"""

VENUE_AUTHORSHIPS_SQL = CATALOG_CTES + """
SELECT r.venue_key, a.doi, a.orcid, a.pos FROM authors a JOIN resolved r ON r.doi = a.doi"""

ALIGNED_METADATA_SQL = CATALOG_CTES + """
SELECT coalesce(v.doi, a.doi, c.doi) AS doi, v.venue_ids, a.authors, c.cites
FROM (SELECT d.doi, coalesce(s.ids, []::VARCHAR[]) AS venue_ids
      FROM venue_dois d LEFT JOIN id_sets s USING (doi)) v
FULL JOIN (SELECT d.doi, coalesce(l.authors, []::VARCHAR[]) AS authors
           FROM author_dois d LEFT JOIN author_lists l USING (doi)) a ON a.doi = v.doi
FULL JOIN cite_lists c ON c.doi = coalesce(v.doi, a.doi)"""

ENTITY_COUNTS_SQL = CATALOG_CTES + """
SELECT (SELECT count(*) FROM publication_entities) AS publications,
       (SELECT count(*) FROM citation_counts WHERE doi NOT IN (
          SELECT id FROM publications UNION SELECT doi FROM author_dois
          UNION SELECT doi FROM venue_dois UNION SELECT doi FROM citing_dois)) AS stubs,
       (SELECT count(*) FROM venue_entities) AS venues,
       (SELECT count(*) FROM person_entities) AS persons,
       (SELECT count(*) FROM (SELECT publisher FROM publications WHERE publisher IS NOT NULL
                              UNION SELECT publisher_id FROM publishers)) AS organizations,
       (SELECT count(*) FROM authors) AS authorships,
       (SELECT count(*) FROM edges) AS citations"""

JOURNAL_ARTICLES_BY_VENUE_SQL = CATALOG_CTES + """
SELECT venue_key, volume, issue, list(id ORDER BY id) AS dois, count(*) AS articles
FROM publication_entities WHERE type = 'journal-article' AND venue_key IS NOT NULL
GROUP BY venue_key, volume, issue"""

AUTHOR_BIBLIOGRAPHY_SQL = CATALOG_CTES + """
SELECT p.id, p.n.g AS given_name, p.n.f AS family_name, list(a.doi ORDER BY a.doi) AS dois,
       count(*) AS publications, min(r.publication_year) AS first_year,
       max(r.publication_year) AS last_year
FROM person_entities p JOIN authors a ON a.orcid = p.id
LEFT JOIN publications r ON r.id = a.doi
GROUP BY p.id, p.n.g, p.n.f"""

VENUE_REPORT_SQL = CATALOG_CTES + """,
vc AS (SELECT r.venue_key, sum(c.citation_count) AS citations
       FROM citation_counts c JOIN resolved r ON r.doi = c.doi GROUP BY r.venue_key),
va AS (SELECT r.venue_key, count(DISTINCT a.orcid) AS authors
       FROM resolved r JOIN authors a ON a.doi = r.doi GROUP BY r.venue_key)
SELECT r.venue_key, count(*) AS publications,
       count(*) FILTER (WHERE p.type = 'journal-article') AS journal_articles,
       coalesce(any_value(va.authors), 0) AS authors,
       CAST(coalesce(any_value(vc.citations), 0) AS BIGINT) AS citations,
       min(p.publication_year) AS first_year, max(p.publication_year) AS last_year
FROM resolved r LEFT JOIN publications p ON p.id = r.doi
LEFT JOIN va ON va.venue_key = r.venue_key LEFT JOIN vc ON vc.venue_key = r.venue_key
GROUP BY r.venue_key"""

MULTI_PUBLISHER_VENUES_SQL = CATALOG_CTES + """
SELECT venue_key, publishers, CAST(len(publishers) AS INTEGER) AS n_publishers
FROM venue_entities WHERE len(publishers) >= 2"""

CSV_ONLY_CATALOG_SQL = CATALOG_CTES + """
SELECT id, title, type, publication_year, issue, volume, chapter,
       'title:' || publication_venue AS venue_key, publication_venue,
       []::VARCHAR[] AS authors, []::VARCHAR[] AS cites
FROM publications"""

PUBLICATION_IRIS_SQL = CATALOG_CTES + """
SELECT id, 'https://graph.invalid/res/publication-' || sha256(id) AS iri
FROM publication_entities"""

PUBLICATION_VENUE_RECORDS_SQL = CATALOG_CTES + """
SELECT e.id, CASE WHEN v.venue_key IS NOT NULL THEN struct_pack(
         venue_key := v.venue_key, ids := v.ids, title := v.title, venue_type := v.venue_type,
         publishers := v.publishers, event := v.event) END AS venue
FROM publication_entities e LEFT JOIN venue_entities v ON v.venue_key = e.venue_key"""

VENUE_PUBLISHER_RECORDS_SQL = CATALOG_CTES + """,
orgs AS (SELECT coalesce(r.id, b.publisher_id) AS id, b.name
         FROM (SELECT DISTINCT publisher AS id FROM publications WHERE publisher IS NOT NULL) r
         FULL JOIN publishers b ON b.publisher_id = r.id)
SELECT v.venue_key,
       coalesce(list(struct_pack(id := o.id, name := o.name) ORDER BY o.id)
                FILTER (WHERE o.id IS NOT NULL), []) AS organizations
FROM venue_entities v LEFT JOIN (SELECT venue_key, unnest(publishers) AS pid
                                 FROM venue_entities) p ON p.venue_key = v.venue_key
LEFT JOIN orgs o ON o.id = p.pid
GROUP BY v.venue_key"""

PUBLICATION_AUTHOR_PEOPLE_SQL = CATALOG_CTES + """
SELECT e.id, coalesce(list(struct_pack(id := a.orcid, given_name := p.n.g,
                                       family_name := p.n.f) ORDER BY a.pos, a.orcid)
                      FILTER (WHERE a.orcid IS NOT NULL), []) AS people
FROM publication_entities e LEFT JOIN authors a ON a.doi = e.id
LEFT JOIN person_entities p ON p.id = a.orcid
GROUP BY e.id"""

CITATION_HOPS_SQL = CATALOG_CTES + """,
walk AS (
  WITH RECURSIVE w(doi, hops) AS (
    SELECT 'doi:10.97007/classic.11', 0
    UNION
    SELECT e.cited_doi, w.hops + 1 FROM w JOIN edges e ON e.citing_doi = w.doi
    WHERE w.hops < 3)
  SELECT doi, hops FROM w)
SELECT doi, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE doi <> 'doi:10.97007/classic.11' GROUP BY doi"""

GRAPH_TRIPLE_SET_SQL = "SELECT DISTINCT subject, predicate, object, datatype FROM graph_triples"

_RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_S = "https://schema.org/"

GRAPH_CTES = f"""
WITH
t AS (SELECT DISTINCT * FROM graph_triples),
typed AS (
  SELECT subject, CASE object WHEN '{_S}ScholarlyArticle' THEN 'journal-article'
                              WHEN '{_S}Chapter' THEN 'book-chapter'
                              ELSE 'proceedings-paper' END AS type
  FROM t WHERE predicate = '{_RDF}' AND object IN ('{_S}ScholarlyArticle', '{_S}Chapter',
                                                     'http://purl.org/spar/fabio/ProceedingsPaper')
),
lit AS (SELECT subject, replace(predicate, '{_S}', '') AS p, object FROM t
        WHERE predicate LIKE '{_S}%'),
dois AS (SELECT DISTINCT y.subject, l.object AS doi FROM typed y
         JOIN lit l ON l.subject = y.subject AND l.p = 'identifier'),
graph_records AS (
  SELECT d.doi AS id,
    (SELECT min(object) FROM lit WHERE subject IN (SELECT subject FROM dois d2
       WHERE d2.doi = d.doi) AND p = 'name') AS title,
    (SELECT min(type) FROM typed WHERE subject IN (SELECT subject FROM dois d2
       WHERE d2.doi = d.doi)) AS type,
    (SELECT min(TRY_CAST(object AS INTEGER)) FROM lit WHERE subject IN (SELECT subject
       FROM dois d2 WHERE d2.doi = d.doi) AND p = 'datePublished') AS publication_year,
    (SELECT min(object) FROM lit WHERE subject IN (SELECT subject FROM dois d2
       WHERE d2.doi = d.doi) AND p = 'issueNumber') AS issue,
    (SELECT min(object) FROM lit WHERE subject IN (SELECT subject FROM dois d2
       WHERE d2.doi = d.doi) AND p = 'volumeNumber') AS volume,
    (SELECT min(object) FROM lit WHERE subject IN (SELECT subject FROM dois d2
       WHERE d2.doi = d.doi) AND p = 'numberedPosition') AS chapter,
    (SELECT min(n.object) FROM lit v JOIN lit n ON n.subject = v.object AND n.p = 'name'
       WHERE v.subject IN (SELECT subject FROM dois d2 WHERE d2.doi = d.doi)
       AND v.p = 'isPartOf') AS publication_venue,
    coalesce((SELECT list_sort(list(DISTINCT i.object)) FROM lit a JOIN lit i
       ON i.subject = a.object AND i.p = 'identifier'
       WHERE a.subject IN (SELECT subject FROM dois d2 WHERE d2.doi = d.doi)
       AND a.p = 'author'), []::VARCHAR[]) AS authors,
    coalesce((SELECT list_sort(list(DISTINCT i.object)) FROM lit c JOIN lit i
       ON i.subject = c.object AND i.p = 'identifier'
       WHERE c.subject IN (SELECT subject FROM dois d2 WHERE d2.doi = d.doi)
       AND c.p = 'citation'), []::VARCHAR[]) AS cites
  FROM (SELECT DISTINCT doi FROM dois) d
)
"""

TRIPLES_TO_CATALOG_SQL = GRAPH_CTES + "SELECT * FROM graph_records"
GRAPH_PUBLICATIONS_IN_YEAR_SQL = GRAPH_CTES + """
SELECT * FROM graph_records WHERE publication_year = 2020"""
GRAPH_PUBLICATION_TITLES_SQL = GRAPH_CTES + f"""
SELECT y.subject,
       (SELECT min(object) FROM t WHERE subject = y.subject AND predicate = '{_S}identifier'
          AND datatype IS NOT NULL) AS doi,
       (SELECT min(object) FROM t WHERE subject = y.subject AND predicate = '{_S}name'
          AND datatype IS NOT NULL) AS title
FROM (SELECT DISTINCT subject FROM typed) y"""
GRAPH_ENTITY_COUNTS_SQL = GRAPH_CTES + f"""
SELECT (SELECT count(*) FROM t) AS triples,
       (SELECT count(DISTINCT subject) FROM typed) AS publications,
       (SELECT count(DISTINCT subject) FROM t WHERE predicate = '{_RDF}'
          AND object IN ('{_S}Periodical', '{_S}Book', '{_S}Event')) AS venues,
       (SELECT count(DISTINCT object) FROM t WHERE predicate = '{_S}author') AS persons,
       (SELECT count(DISTINCT object) FROM t WHERE predicate = '{_S}publisher') AS publishers,
       (SELECT count(*) FROM (SELECT DISTINCT subject, object FROM t
          WHERE predicate = '{_S}citation')) AS citations"""

FEDERATED_MOST_CITED_PUBLICATIONS_SQL = (CATALOG_CTES.rstrip() + "," +
                                         GRAPH_CTES.replace("WITH", "", 1) + """,
fed_edges AS (
  SELECT citing_doi, cited_doi FROM edges
  UNION SELECT id, unnest(cites) FROM graph_records),
fed_counts AS (SELECT cited_doi AS id, count(*) AS citation_count FROM fed_edges
               GROUP BY cited_doi)
SELECT id, citation_count FROM fed_counts
WHERE citation_count = (SELECT max(citation_count) FROM fed_counts)""")

FEDERATED_CATALOGS_SQL = (CATALOG_CTES.rstrip() + "," + GRAPH_CTES.replace("WITH", "", 1) + """
SELECT coalesce(a.id, b.id) AS id, coalesce(a.title, b.title) AS title,
       coalesce(a.type, b.type) AS type,
       coalesce(a.publication_year, b.publication_year) AS publication_year,
       coalesce(a.issue, b.issue) AS issue, coalesce(a.volume, b.volume) AS volume,
       coalesce(a.chapter, b.chapter) AS chapter,
       coalesce(a.publication_venue, b.publication_venue) AS publication_venue,
       list_concat(coalesce(a.authors, []::VARCHAR[]),
                   list_sort(list_filter(coalesce(b.authors, []::VARCHAR[]),
                                         lambda x: NOT list_contains(coalesce(a.authors,
                                                                []::VARCHAR[]), x))))
         AS authors,
       list_sort(list_distinct(list_concat(coalesce(a.cites, []::VARCHAR[]),
                                           coalesce(b.cites, []::VARCHAR[])))) AS cites
FROM publication_entities a FULL JOIN graph_records b ON a.id = b.id""")

AUTHOR_H_INDEX_SQL = CATALOG_CTES + """,
work_counts AS (
  SELECT a.orcid, coalesce(c.citation_count, 0) AS c,
         row_number() OVER (PARTITION BY a.orcid
                            ORDER BY coalesce(c.citation_count, 0) DESC) AS k
  FROM authors a LEFT JOIN citation_counts c ON c.doi = a.doi)
SELECT p.id, p.n.g AS given_name, p.n.f AS family_name, count(*) AS works,
       CAST(sum(w.c) AS BIGINT) AS citations,
       CAST(max(least(w.c, w.k)) AS BIGINT) AS h_index
FROM person_entities p JOIN work_counts w ON w.orcid = p.id
GROUP BY p.id, p.n.g, p.n.f"""

PUBLICATIONS_PER_YEAR_SQL = CATALOG_CTES + """
SELECT publication_year, type, count(*) AS publications FROM publications
GROUP BY publication_year, type"""

COAUTHOR_NETWORK_SQL = CATALOG_CTES + """
SELECT a.orcid AS author_a, b.orcid AS author_b, count(*) AS works,
       min(p.publication_year) AS first_year, max(p.publication_year) AS last_year
FROM authors a JOIN authors b ON a.doi = b.doi AND a.orcid < b.orcid
LEFT JOIN publications p ON p.id = a.doi
GROUP BY a.orcid, b.orcid"""

RESOLVED_ORCIDS_SQL = CATALOG_CTES + """,
named AS (
  SELECT doi, orcid, lower(given_name) AS given_name, lower(family_name) AS family_name
  FROM author_entries WHERE given_name IS NOT NULL AND family_name IS NOT NULL),
missing AS (
  SELECT DISTINCT doi, given_name, family_name FROM named WHERE orcid IS NULL AND doi IS NOT NULL),
candidates AS (
  SELECT DISTINCT m.doi, m.given_name, m.family_name, n.orcid,
         EXISTS (SELECT 1 FROM authors here JOIN authors there ON here.orcid = there.orcid
                 JOIN authors own ON own.doi = there.doi
                 WHERE here.doi = m.doi AND there.doi <> m.doi AND own.orcid = n.orcid
                   AND here.orcid <> n.orcid) AS worked_together
  FROM missing m JOIN named n USING (given_name, family_name) WHERE n.orcid IS NOT NULL)
SELECT m.doi, m.given_name, m.family_name, count(c.orcid) AS candidates,
       CASE WHEN count(c.orcid) = 1 THEN min(c.orcid)
            WHEN count(*) FILTER (WHERE worked_together) = 1
            THEN min(c.orcid) FILTER (WHERE worked_together) END AS orcid
FROM missing m LEFT JOIN candidates c USING (doi, given_name, family_name)
GROUP BY m.doi, m.given_name, m.family_name"""

JOURNAL_IMPACT_FACTOR_SQL = CATALOG_CTES + """,
articles AS (
  SELECT p.id, p.venue_key, p.publication_year FROM publication_entities p JOIN venue_entities v USING (venue_key)
  WHERE v.venue_type = 'journal' AND p.type = 'journal-article'),
windows AS (
  SELECT a.venue_key, y.year, count(*) AS articles
  FROM (SELECT DISTINCT publication_year AS year FROM publication_entities WHERE publication_year IS NOT NULL) y
  JOIN articles a ON y.year - a.publication_year IN (1, 2) GROUP BY a.venue_key, y.year),
received AS (
  SELECT a.venue_key, c.publication_year AS year, count(*) AS citations
  FROM edges e JOIN publication_entities c ON c.id = e.citing_doi JOIN articles a ON a.id = e.cited_doi
  WHERE c.publication_year - a.publication_year IN (1, 2) GROUP BY a.venue_key, c.publication_year)
SELECT w.venue_key, w.year, w.articles, coalesce(r.citations, 0) AS citations,
       coalesce(r.citations, 0) / w.articles AS impact
FROM windows w LEFT JOIN received r ON r.venue_key = w.venue_key AND r.year = w.year"""

_BASE = "https://graph.invalid/res/"
_XS = "http://www.w3.org/2001/XMLSchema#string"
_XI = "http://www.w3.org/2001/XMLSchema#integer"

CATALOG_TRIPLES_SQL = CATALOG_CTES + f""",
p AS (SELECT '{_BASE}publication-' || sha256(id) AS s, * FROM publication_entities),
v AS (SELECT '{_BASE}venue-' || sha256(venue_key) AS s, * FROM venue_entities),
h AS (SELECT '{_BASE}person-' || sha256(id) AS s, id, n.g AS g, n.f AS f
      FROM person_entities),
o AS (SELECT '{_BASE}publisher-' || sha256(id) AS s, id, name FROM (
        SELECT coalesce(r.id, b.publisher_id) AS id, b.name
        FROM (SELECT DISTINCT publisher AS id FROM publications
              WHERE publisher IS NOT NULL) r
        FULL JOIN publishers b ON b.publisher_id = r.id)),
all_triples AS (
  SELECT s, '{_RDF}' AS pr, CASE type WHEN 'journal-article' THEN '{_S}ScholarlyArticle'
         WHEN 'book-chapter' THEN '{_S}Chapter'
         WHEN 'proceedings-paper' THEN 'http://purl.org/spar/fabio/ProceedingsPaper' END AS ob,
         NULL AS dt FROM p
  UNION ALL SELECT s, '{_S}identifier', id, '{_XS}' FROM p
  UNION ALL SELECT s, '{_S}name', title, '{_XS}' FROM p
  UNION ALL SELECT s, '{_S}datePublished', CAST(publication_year AS VARCHAR), '{_XI}' FROM p
  UNION ALL SELECT s, '{_S}issueNumber', CASE WHEN type = 'journal-article' THEN issue END,
                   '{_XS}' FROM p
  UNION ALL SELECT s, '{_S}volumeNumber', CASE WHEN type = 'journal-article' THEN volume END,
                   '{_XS}' FROM p
  UNION ALL SELECT s, '{_S}numberedPosition', CASE WHEN type = 'book-chapter' THEN chapter END,
                   '{_XS}' FROM p
  UNION ALL SELECT s, '{_S}isPartOf', '{_BASE}venue-' || sha256(venue_key), NULL FROM p
  UNION ALL SELECT s, '{_S}author', '{_BASE}person-' || sha256(unnest(authors)), NULL FROM p
  UNION ALL SELECT s, '{_S}citation', '{_BASE}publication-' || sha256(unnest(cites)), NULL
            FROM p
  UNION ALL SELECT s, '{_RDF}', CASE venue_type WHEN 'journal' THEN '{_S}Periodical'
         WHEN 'book' THEN '{_S}Book' WHEN 'proceedings' THEN '{_S}Event' END, NULL FROM v
  UNION ALL SELECT s, '{_S}identifier', unnest(ids), '{_XS}' FROM v
  UNION ALL SELECT s, '{_S}name', title, '{_XS}' FROM v
  UNION ALL SELECT s, '{_S}publisher', '{_BASE}publisher-' || sha256(unnest(publishers)), NULL
            FROM v
  UNION ALL SELECT s, '{_S}recordedIn', event, '{_XS}' FROM v
  UNION ALL SELECT s, '{_S}identifier', id, '{_XS}' FROM h
  UNION ALL SELECT s, '{_S}givenName', g, '{_XS}' FROM h
  UNION ALL SELECT s, '{_S}familyName', f, '{_XS}' FROM h
  UNION ALL SELECT s, '{_S}identifier', id, '{_XS}' FROM o
  UNION ALL SELECT s, '{_S}name', name, '{_XS}' FROM o)
SELECT DISTINCT s AS subject, pr AS predicate, ob AS object, dt AS datatype
FROM all_triples WHERE ob IS NOT NULL"""
