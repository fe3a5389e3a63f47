"""Queries that apply each corpus operator to a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (
    bpe,
    html_extraction,
    quality,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from rentlens.llm.decontamination import find_contamination
from rentlens.llm.embedding_duplicates import group_similar_embeddings
from rentlens.llm.near_duplicates import JaccardSimilarityConfig, group_near_duplicates
from rentlens.llm.vocabulary import read_tokenizer
from rentlens.sources.scratch import scratch_location
from rentlens.sources.tables import read_table

END_OF_DOCUMENT = 2

# Crawl policy rules as (verdict, host, path).
SITE_POLICY = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)


def get_document_site() -> quality.Site:
    """Use ``source`` as the host and ``lang`` as the section, since documents have no URL."""
    return quality.Site(F.col("source"), F.col("lang"))


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, JaccardSimilarityConfig(shingle_words=4))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages labelled by their markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the capture index."""
    output_dir = scratch_location(spark, "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures = warc.index_captures(warc.read_archives(spark, output_dir))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    codec = bpe.BpeCodec.for_corpus(documents, read_tokenizer())
    digests = codec.digests(codec.encode("text")).alias("digests")
    return documents.select("doc_id", digests).select("doc_id", "digests.*")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(documents, labels.where(~_is_held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, training on 75% of the labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality(documents, labels.where(~_is_held_out()))
    scored = quality.score_quality(documents, model, get_document_site())
    return scored.withColumn("held_out", _is_held_out())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site policy, falling back to the host keyword blocklist."""
    site_rules = url_filter.build_site_rules(SITE_POLICY)
    pages = read_table(spark, data_dir, "pages")
    verdicts = url_filter.classify_urls(
        pages, site_rules + url_filter.build_host_blocklist_rules()
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    return verdicts.withColumns(
        {
            "rule": F.when(is_site_rule, verdicts["rule"]),
            "trade": F.when(~is_site_rule, verdicts["rule"]),
        }
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to seekable files, read them back and return digests."""
    output_dir = scratch_location(spark, "tokens").path
    encoder = token_files.TextEncoder(read_tokenizer(), END_OF_DOCUMENT)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    return token_files.audit_token_files(spark, output_dir)
