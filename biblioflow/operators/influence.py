"""How influential works and journals are, by who cites them."""

from __future__ import annotations

from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from biblioflow.operators.venues import venue_assignment
from biblioflow.session import write_table

if TYPE_CHECKING:
    from biblioflow.catalog import Catalog

#: Share of its rank that a work hands on to the works it cites.
DAMPING = 0.85


def citation_rank(references: DataFrame, error: float = 0.001) -> DataFrame:
    """PageRank ``(id, rank)`` of all works in ``references`` (citing_doi, cited_doi; null if it cites nothing).

    Ranks sum to 1 and each lies within ``error`` of its exact value. Every
    work starts with one unit. In each step the units that arrived last move on
    to the cited works, damped; a work's rank is the share of all units that
    ever arrived at it. What works without citations would spread over all
    works changes every rank by the same factor, so it needs no step of its own.

    Once no work receives more than a fraction e of its first unit, all later
    steps together add less than e of any work's total, because they repeat the
    first steps with at most e times the units. That bounds the error.
    """
    references = write_table(references, "citations")
    ids = references.select(F.explode(F.array("citing_doi", "cited_doi")).alias("id")).where("id is not null").distinct()
    # Steps move numbers, which are shorter than DOIs.
    works = write_table(ids.withColumn("work", F.monotonically_increasing_id()), "numbered-works")
    citing, cited = works.toDF("citing_doi", "work"), works.toDF("cited_doi", "cited")
    links = references.join(cited, "cited_doi").join(citing, "citing_doi").select("work", "cited")
    # Kept by citing work, so that a step moves only units, never the links.
    parts = int(references.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (links.repartition(parts, "work").groupBy("work").agg(F.collect_list("cited").alias("cites"))
             .sortWithinPartitions("work").persist())
    links.count()  # Spark knows how a kept table is partitioned only once it is computed.
    arrived, most = [write_table(works.select("work", F.lit(1.0).alias("units")), "rank-step")], 1.0
    while most is not None and most > error / 3:
        moved = (links.join(arrived[-1], "work")
                 .select(F.explode("cites").alias("work"), (DAMPING * F.col("units") / F.size("cites")).alias("units"))
                 .groupBy("work").agg(F.sum("units").alias("units")))
        seen = Observation()
        arrived.append(write_table(moved.observe(seen, F.max("units").alias("most")), "rank-step"))
        most = seen.get["most"]
    links.unpersist()
    units = reduce(DataFrame.unionByName, arrived).groupBy("work").agg(F.sum("units").alias("units"))
    units = write_table(units.join(works, "work").select("id", "units"), "rank-units")
    total = units.agg(F.sum("units").alias("total"))
    return units.crossJoin(F.broadcast(total)).select("id", (F.col("units") / F.col("total")).alias("rank"))


def journal_impact_factor(cat: "Catalog") -> DataFrame:
    """Citations of a year to a journal's articles of the two years before, per article.

    ``(venue_key, year, articles, citations, impact)``, a row for each year of
    any publication in which the journal has such articles. Citations are
    counted per cited article and year before they meet their journal.
    """
    placed = write_table(venue_assignment(cat).select("doi", "venue_key", "venue_type"), "venue-assignment")
    # A venue's type is the smallest of its works' types.
    journals = placed.groupBy("venue_key").agg(F.min("venue_type").alias("type")).where("type = 'journal'").select("venue_key")
    dated = cat.publications.where("publication_year is not null").select("id", "type", "publication_year")
    articles = write_table(dated.where("type = 'journal-article'").join(placed, F.col("id") == F.col("doi"))
                           .join(journals, "venue_key", "left_semi").select("id", "venue_key", "publication_year"), "articles")
    years = dated.select(F.col("publication_year").alias("year")).distinct()
    counted = (articles.groupBy("venue_key", "publication_year").agg(F.count(F.lit(1)).alias("n"))
               .select("venue_key", "n", F.explode(F.array(F.col("publication_year") + 1, F.col("publication_year") + 2)).alias("year"))
               .groupBy("venue_key", "year").agg(F.sum("n").alias("articles")).join(years, "year", "left_semi"))
    cited = (cat.citations.join(dated.select(F.col("id").alias("citing_doi"), F.col("publication_year").alias("year")), "citing_doi")
             .groupBy(F.col("cited_doi").alias("id"), "year").agg(F.count(F.lit(1)).alias("n")))
    received = (cited.join(articles, "id").where((F.col("year") - F.col("publication_year")).isin(1, 2))
                .groupBy("venue_key", "year").agg(F.sum("n").alias("citations")))
    return (counted.join(received, ["venue_key", "year"], "left").fillna(0, ["citations"])
            .select("venue_key", "year", "articles", "citations", (F.col("citations") / F.col("articles")).alias("impact")))
