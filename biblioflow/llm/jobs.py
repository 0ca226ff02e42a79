"""Named jobs over a folder of corpus tables.

Each takes ``(spark, root)``, where ``root`` holds documents, labels, pages
and embeddings as Parquet. Tokenizer files come from ``tokenizers``, a folder
that defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.alignment import align_tokens, link_counts, score_links
from biblioflow.llm.batches import held_out, read_texts, written
from biblioflow.llm.bpe import encode_and_decode
from biblioflow.llm.html_text import extract_main_text
from biblioflow.llm.language import fit_languages, identify_language
from biblioflow.llm.merkle import fingerprint_edits
from biblioflow.llm.near_text import group_near_duplicates
from biblioflow.llm.near_vectors import link_near_vectors
from biblioflow.llm.packing import pack_documents
from biblioflow.llm.quality import fit_quality, score_quality
from biblioflow.llm.secret_scan import GENERAL_RULES, find_secrets
from biblioflow.llm.url_rules import judge_urls
from biblioflow.llm.wavelet import read_token_shards, write_token_shards
from biblioflow.llm.whitening import finite_vectors, whiten_vectors

#: (verdict, host, path prefix) of the crawl's allow and block list.
CRAWL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
               ("block", "net", "/es/"), ("block", "net", "/fr/")]


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate texts of each document."""
    found = group_near_duplicates(read_texts(spark, root, "documents"))
    return found.select("doc_id", "class_id", "kept")


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Predicted language of each document; a third of them takes no part in learning."""
    docs = read_texts(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    packed = pack_documents(read_texts(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a third of them takes no part in learning."""
    docs = read_texts(spark, root, "documents")
    model = fit_quality(docs.where(~held_out(F.col("doc_id"))), spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the url of each page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), CRAWL_RULES)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    docs = read_texts(spark, root, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json", tokenizers))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    pages = read_texts(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document beside those of an edited text and of the next document."""
    found = fingerprint_edits(read_texts(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def token_shards(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place and digest of each document's ids, read back from the shard files."""
    path = write_token_shards(read_texts(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings of one label with cosine 0.98 or more."""
    return link_near_vectors(read_texts(spark, root, "embeddings"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those that the general rules find."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    general = [rule.kind for rule in GENERAL_RULES]
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    among = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(among(kind)).cast("long").alias(f"n_{kind}") for kind in general],
                        F.sha2(listed(among(*general)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 whitened components of each embedding, one row each, computed on a grid of whole numbers.

    The grid makes ``deviation``, n^2 times a vector's squared distance from the mean, exact.
    """
    vectors = finite_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    grid = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    found = whiten_vectors(grid, "x", components=32)
    distance = F.reduce(F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in found.sums]), lambda x, s: found.n * x - s),
                        F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return (found.rows.select("vec_id", distance.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are in all documents."""
    docs = read_texts(spark, root, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = written(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links",
                                    F.monotonically_increasing_id().alias("row")), "aligned-tokens")
    return score_links(stored, written(link_counts(stored), "link-counts")).drop("row")
