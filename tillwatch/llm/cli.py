"""Prepare a text corpus for training, one step per command.

Documents are Parquet rows with doc_id and text columns. Commands never overwrite existing output.
An option that is not on the command line is looked up in the environment (--inputPath as
TILLWATCH_INPUT_PATH), then in the --config file (as input.path).
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.dispatch import dispatch
from tillwatch.llm.decontamination import SearchConfig, drop_contaminated
from tillwatch.llm.fingerprints import compare_versions
from tillwatch.llm.language import MIN_CONFIDENCE, fit_language_model, identify_language
from tillwatch.llm.mixing import SizedCorpus
from tillwatch.llm.repeats import MIN_REPEAT_BYTES, remove_duplicate_substrings
from tillwatch.llm.secret_scan import scan_secrets
from tillwatch.llm.sharding import MAX_SHARD_BYTES, write_shards
from tillwatch.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.token_store import write_token_store


def languages(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    training_path: str | None = None,
    min_confidence: str | float = MIN_CONFIDENCE,
) -> None:
    """Predict document languages after training on the lang column of the input or another table."""
    model = fit_language_model(spark.read.parquet(training_path or input_path))
    docs = spark.read.parquet(input_path)
    identify_language(docs, model, min_confidence=float(min_confidence)).write.parquet(
        output_path
    )


def deduplicate(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    max_distance: str | int = MAX_DISTANCE,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    docs = spark.read.parquet(input_path)
    drop_near_duplicates(docs, max_distance=int(max_distance)).write.parquet(
        output_path
    )


def repeats(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    min_bytes: str | int = MIN_REPEAT_BYTES,
) -> None:
    """Write each document's bytes after removing substrings that occur in an earlier document."""
    docs = spark.read.parquet(input_path)
    remove_duplicate_substrings(docs, min_bytes=int(min_bytes)).write.parquet(
        output_path
    )


def decontaminate(
    spark: SparkSession,
    *,
    input_path: str,
    benchmark_path: str,
    output_path: str,
    answer_column: str | None = None,
) -> None:
    """Drop documents that contain an item from a benchmark table with item_id and text columns."""
    docs = spark.read.parquet(input_path)
    benchmark = spark.read.parquet(benchmark_path)
    drop_contaminated(
        docs, benchmark, SearchConfig(answer_col=answer_column)
    ).write.parquet(output_path)


def secrets(
    spark: SparkSession,
    *,
    input_path: str,
    ledger_path: str,
    output_path: str,
    path_columns: str = "doc_id",
) -> None:
    """Write the locations of secrets in each document, scanning only content not in the ledger."""
    docs = spark.read.parquet(input_path)
    scan_secrets(docs, ledger_path, path_cols=path_columns.split(",")).write.parquet(
        output_path
    )


def compare(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    old_column: str,
    new_column: str,
) -> None:
    """Replace two text columns with their fingerprints and the difference between them."""
    compared = compare_versions(spark.read.parquet(input_path), old_column, new_column)
    compared.drop(old_column, new_column).write.parquet(output_path)


def mix(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    weights: str,
    words: str,
    max_epochs: str | float = 1,
) -> None:
    """Sample to a total word budget, split across sources by weights such as web=5,books=2."""
    entries = (entry.rpartition("=") for entry in weights.split(","))
    source_weights = {source: float(weight) for source, _, weight in entries}
    corpus = SizedCorpus(spark.read.parquet(input_path))
    corpus.mix(
        source_weights, float(words), float(max_epochs)
    ).documents().write.parquet(output_path)


def shard(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    max_bytes: str | int = MAX_SHARD_BYTES,
) -> None:
    """Write the documents as size-limited shards, along with a shard index."""
    write_shards(spark.read.parquet(input_path), output_path, int(max_bytes))


def encode(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    tokenizer_path: str,
    end_id: str,
) -> None:
    """Tokenize the documents and write them to a random-access token store."""
    write_token_store(
        spark.read.parquet(input_path), output_path, tokenizer_path, int(end_id)
    )


def count(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    end_id: str,
    dtype: str = "<u2",
) -> None:
    """Write the start offset and length of every document in a directory of flat token files."""
    count_tokens(spark, input_path, int(end_id), dtype).write.parquet(output_path)


COMMANDS = {
    "languages": languages,
    "deduplicate": deduplicate,
    "repeats": repeats,
    "decontaminate": decontaminate,
    "secrets": secrets,
    "compare": compare,
    "mix": mix,
    "shard": shard,
    "encode": encode,
    "count": count,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    dispatch("tillwatch.llm", __doc__, COMMANDS, arguments, spark)
