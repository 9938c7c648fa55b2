"""Predefined queries, each applying one operator with production settings to a full table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.llm.embedding_dedup import find_embedding_duplicates
from cohortree.llm.jaccard import find_near_duplicate_groups
from cohortree.llm.mixing import cyclic_weights, mix_sources
from cohortree.llm.neighbours import find_nearest_neighbours
from cohortree.llm.packing import pack_documents
from cohortree.llm.quality import resample_by_importance
from cohortree.llm.substrings import remove_repeated_passages
from cohortree.llm.toxicity import fit_toxicity, score_toxicity
from cohortree.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from cohortree.llm.warc import read_archives, write_archives
from cohortree.operators.joins import join_lookup
from cohortree.scratch import new_scratch_location, stage
from cohortree.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Hostnames that indicate gambling, drugs, pornography, spam or tracking. Blocked when no site rule matches.
BLOCKED_HOST_PATTERNS = (
    "*casino*",
    "*-bets.*",
    "*pills*",
    "adult-*",
    "*porn*",
    "spam*",
    "ads.*",
    "ads-*",
)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    ).neighbours


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting text labelled as high quality."""
    return resample_by_importance(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a quarter of the ids out of training to evaluate accuracy."""
    documents = read_table(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    fallback_rules = [Rule(BLOCK, host) for host in BLOCKED_HOST_PATTERNS]
    return classify_urls(
        read_table(spark, folder, "pages"), SITE_RULES, fallback=fallback_rules
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, resolving each revisit to its response."""
    location = new_scratch_location(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), location)
    raw_records = read_archives(spark, location).withColumn(
        "size", F.length("payload").cast("long")
    )
    records = stage(raw_records.drop("payload", "url", "file"))
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size"
    )
    revisits = join_lookup(
        records.filter("record_type = 'revisit'").drop("size"),
        targets,
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    mix = mix_sources(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
