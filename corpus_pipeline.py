"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the table directory. All stages but the
last preserve their input columns. Stages drop rows with a null `doc_id` and deduplicate by `doc_id`,
keeping the row whose text sorts last; only source mixing then reintroduces duplicates.
Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.llm.frames import deduplicate_by_key
from cohortree.llm.jaccard import find_near_duplicate_groups
from cohortree.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from cohortree.llm.packing import pack_documents
from cohortree.llm.quality import resample_by_importance
from cohortree.llm.queries import SOURCE_WEIGHTS, default_tokenizer
from cohortree.llm.substrings import remove_repeated_passages
from cohortree.scratch import new_scratch_location, staging_scope
from cohortree.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting documents labelled high quality. Drop documents with no words."""
    resampled_df = resample_by_importance(docs, read_table(spark, sf_dir, "labels"))
    return _deduplicate_by_id(docs).join(
        resampled_df.filter("kept"), "doc_id", "left_semi"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Documents with no words are always kept."""
    duplicates_df = find_near_duplicate_groups(docs).filter("doc_id != component_id")
    return _deduplicate_by_id(docs).join(duplicates_df, "doc_id", "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update `n_chars`. Drop documents that lose all their words."""
    cleaned_df = remove_repeated_passages(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    metadata_df = (
        _deduplicate_by_id(docs)
        .drop("text")
        .select("doc_id", F.struct("*").alias("row"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    updated_df = cleaned_df.join(metadata_df, "doc_id").select(updated_row.alias("row"))
    return updated_df.select(*[F.col("row")[name].alias(name) for name in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their `doc_id`."""
    return repeat_documents(
        _deduplicate_by_id(docs), mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeated documents, and pack the token chunks into 2048-token sequences."""
    return pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        location = new_scratch_location(spark, name)
        with staging_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(location)
        docs = spark.read.schema(result_df.schema).parquet(location)
    return docs


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text")
