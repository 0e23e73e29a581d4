"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve the
``documents`` schema; from source mixing onward, a document sampled twice appears as two rows. See
the operator docstrings for the handling of nulls, empty or very long texts, ties and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.language import fit_language_model, filter_by_language_confidence
from tillwatch.llm.queries import (
    load_benchmark,
    load_documents,
    build_standard_mix,
    store_and_verify,
)
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.storage import IterationState, scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, load_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size."""
    return build_standard_mix(docs).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write the token store and return each document's location and checksum."""
    return store_and_verify(docs, store_path or scratch_path(spark, "tokens"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared storage.

    Without a ``store_path``, the token store lasts only until the application ends.
    """
    docs = load_documents(spark, sf_dir)
    state = IterationState(spark)
    for _, stage in STAGES:
        options = {"store_path": store_path} if stage is encode_tokens else {}
        docs = state.save(stage(spark, docs, sf_dir, **options))
    return docs
