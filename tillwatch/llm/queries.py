"""Queries that apply the corpus operators to the ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    get,
    isnull,
    lit,
    sha2,
    transform,
)

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language import fit_language_model, identify_language
from tillwatch.llm.mixing import Mix, SizedCorpus
from tillwatch.llm.repeats import remove_duplicate_substrings
from tillwatch.llm.secret_scan import GENERIC_RULES, scan_secrets
from tillwatch.llm.sharding import read_shards, text_bytes, write_shards
from tillwatch.llm.simhash import fingerprint_hex, find_near_duplicate_groups
from tillwatch.llm.token_store import read_token_store, write_token_store
from tillwatch.llm.tokenizing import resolve_tokenizer_path
from tillwatch.operators.sequences import Sequences, row_number
from tillwatch.sources.tables import load_table
from tillwatch.storage import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_FACTOR = 1.5
MAX_EPOCHS = 2


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "benchmark")


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with a budget of 1.5x the corpus word count and at most two epochs per source."""
    corpus = SizedCorpus(docs)
    sources = corpus.sources.withColumn("is_null", isnull("source"))
    ranked = (
        Sequences.of(sources, [], ["is_null", "source"])
        .measure(place=row_number())
        .rows
    )
    weight_idx = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = ranked.withColumn("weight", get(lit(list(SOURCE_WEIGHTS)), weight_idx))
    return corpus.mix(weights, BUDGET_FACTOR * corpus.total_size(), MAX_EPOCHS)


def store_and_verify(docs: DataFrame, path: str) -> DataFrame:
    """Write documents to a token store and read back each document's location and checksum."""
    write_token_store(docs, path, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    return read_token_store(docs.sparkSession, path, with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the corpus ``held_out`` from training."""
    docs = load_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token store, read back from the written files."""
    return store_and_verify(
        load_documents(spark, data_dir), scratch_path(spark, "tokens")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the standard mix."""
    return build_standard_mix(load_documents(spark, data_dir)).accounts()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest for generic rules, and spans for all."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(
        load_documents(spark, data_dir), scratch_path(spark, "ledger")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards, then return the shard that each document is read back from and its size."""
    path = scratch_path(spark, "sharded")
    manifest = write_shards(load_documents(spark, data_dir), path)
    manifest = manifest.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    size = text_bytes("text").alias("n_bytes")
    sharded_docs = read_shards(spark, path).select("doc_id", size, "shard")
    return sharded_docs.join(manifest, "shard").select(
        "doc_id", "n_bytes", *manifest.columns
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(load_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum scores."""
    results = find_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    scores = ("cosine", "lcs_share", "answer_share")
    return results.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        *(F.round(array_max(f"matches.{score}"), 3).alias(score) for score in scores),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier ones, and hash the remaining text."""
    return remove_duplicate_substrings(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
