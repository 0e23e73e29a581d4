"""Builders for small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Synthetic languages, each with its own syllable set.
SYLLABLES = {
    "north": ["sk", "ør", "ul", "fj", "en", "ta", "hv", "ik"],
    "south": ["ma", "ño", "li", "ta", "ci", "ón", "ra", "be"],
    "east": ["zh", "ko", "wy", "cz", "en", "ły", "pr", "ra"],
}
# Intermediate column names used by the operators, plus two that need quoting.
CLASHING_NAMES = (
    "row key hash size node blob path matches slot shard depth copies threshold score old found "
    "likeness runs start draw a.b c`d"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{lang} {seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def random_letters(seed: object, length: int) -> str:
    return "".join(random.Random(str(seed)).choices(string.ascii_letters, k=length))


def split_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def likeness(old_text: str | None, new_text: str | None) -> float:
    """Compute paragraph-level Jaccard similarity by brute force.

    Each prefix or suffix shared by removed and added paragraphs counts as a third of a match.
    """

    def get_affixes(lines: set[str]) -> set[tuple[str, str]]:
        return {
            affix
            for line in lines
            for affix in (("opening", line[:16]), ("closing", line[-16:]))
        }

    old = split_paragraphs(old_text)
    new = split_paragraphs(new_text)
    overlap = len(old & new) + len(get_affixes(old - new) & get_affixes(new - old)) / 3
    return overlap / (len(old) + len(new) - overlap) if old | new else 1.0


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 80), "north", "a"),
        (1, generate_text(1, 80), "north", "a"),
        (1, generate_text(2, 80, "south"), "south", "b"),
        (2, None, "north", "a"),
        (3, "", None, None),
        (4, " \n\t", "south", ""),
        (5, generate_text(1, 80), None, "b"),
        (None, generate_text(3, 80, "south"), "south", None),
        (None, None, None, None),
        (-(2**63), "123 !? 🚩", "north", "a"),
        (2**63 - 1, generate_text(4, 70_000), "north", "b"),
    ]
