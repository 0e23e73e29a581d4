"""Normalize alert reason texts and cluster their spelling variants."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_xor,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    split,
    struct,
    transform,
    translate,
    trim,
    xxhash64,
)

from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.reasons import normalize_reason
from tillwatch.operators.graph import connected_components
from tillwatch.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from tillwatch.plans.report.rankings import count_reasons
from tillwatch.sources.tables import load_alerts
from tillwatch.storage import materialize

# Two texts are similar if they differ by at most one edit per CHARACTERS_PER_EDIT characters
# (so "ip alta" and "ip alfa" do not match), or if the Jaccard similarity of their word sets is
# at least MIN_SHARED_WORDS.
CHARACTERS_PER_EDIT = 8
MIN_SHARED_WORDS = 0.8

# Candidate pairs grow quadratically with block size, so even small blocks are worth salting.
_MIN_HOT_BLOCK_ROWS = 1000
_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _ASCII)


def count_templates(alerts: DataFrame) -> DataFrame:
    """Count occurrences and variants per template, and include its most frequent raw text."""
    return (
        count_reasons(alerts)
        .groupBy(normalize_reason("razon").alias("template"))
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("variants"),
            _most_frequent_text().alias("commonest_text"),
        )
        .where(col("template") != "")
    )


def cluster_reason_texts(alerts: DataFrame) -> DataFrame:
    """Assign every distinct reason text to a cluster.

    Each text is reduced to a ``wording`` by normalizing case, accents, punctuation and numbers.
    A wording links to a more frequent wording that is its prefix (e.g. a rule followed by a note),
    or otherwise to its most frequent fuzzy match. Texts are compared in full, regardless of length.
    Each wording has at most one parent, so a rare text cannot merge the clusters of two rules.
    Each cluster is labeled with its most frequent wording.
    """
    texts = materialize(
        count_reasons(alerts)
        .withColumn(
            "wording", normalize_reason(translate("razon", _FULL_WIDTH, _ASCII))
        )
        .withColumn("wording", _normalize_template(col("wording")))
    )
    wordings = materialize(
        texts.groupBy("wording").agg(
            F.sum("count").alias("count"), count("*").alias("texts")
        )
    )
    matches = _find_prefix_matches(wordings).unionByName(_find_fuzzy_matches(wordings))
    edges = matches.groupBy("wording").agg(
        F.min(struct("preference", "leader"))["leader"]
    )
    edges = edges.toDF("wording", "leader").select(
        "wording", col("leader.wording").alias("to")
    )
    components = connected_components(edges).toDF("wording", "component")
    members = materialize(
        wordings.join(components, "wording", "left").withColumn(
            "component", coalesce("component", "wording")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(_frequency_sort_key())["wording"].alias("group_label"),
        F.sum("texts").alias("group_texts"),
        F.sum("count").alias("group_occurrences"),
    )
    cluster_lookup = salted_join(
        members.select("wording", "component"), clusters, ["component"]
    )
    return salted_join(texts, cluster_lookup, ["wording"]).select(
        "razon",
        col("count").alias("occurrences"),
        "group_label",
        "group_texts",
        "group_occurrences",
    )


def _most_frequent_text() -> Column:
    return min_by("razon", struct(-col("count"), "razon"))


def _normalize_template(template: Column) -> Column:
    """Reduce a template to words and number placeholders, or keep it as is if it has neither."""
    words = trim(regexp_replace(template, r"[^\p{L}#]+", " "))
    return coalesce(nullif(regexp_replace(words, "#( #)++", "#"), lit("")), template)


def _frequency_sort_key() -> Column:
    """Build a key that sorts wordings by descending frequency, then by ascending length."""
    return struct(
        (-col("count")).alias("rarity"), length("wording").alias("size"), "wording"
    )


def _find_prefix_matches(wordings: DataFrame) -> DataFrame:
    """Match each wording to its higher-ranked prefixes (``leader``), preferring the longest."""
    prefix_window = Window.partitionBy("name").orderBy("place")
    word_hashes = (xxhash64(lit(seed), "place", "word") for seed in range(2))
    prefix_hash = array(
        *(bit_xor(word_hash).over(prefix_window) for word_hash in word_hashes)
    )
    keyed = wordings.select(
        md5("wording").alias("name"), _frequency_sort_key().alias("own")
    )
    prefixes = materialize(
        keyed.withColumn("words", split("own.wording", " "))
        .select("name", F.size("words").alias("size"), "words")
        .select("name", "size", posexplode("words").alias("place", "word"))
        .select(
            "name",
            "place",
            expr("place = size - 1 AS is_whole"),
            prefix_hash.alias("opening"),
        )
    )
    parents = (
        prefixes.where("is_whole")
        .join(keyed, "name")
        .selectExpr("opening", "own AS leader")
    )
    return (
        salted_join(prefixes.where(~col("is_whole")), parents, ["opening"], "inner")
        .join(keyed, "name")
        .where(col("leader") < col("own"))
        .selectExpr("own.wording", "leader", "-place - 1 AS preference")
    )


def _find_fuzzy_matches(wordings: DataFrame) -> DataFrame:
    """Match each wording to similar, more frequent wordings (``leader``).

    The most frequent match is always included, as similar wordings are guaranteed to share a
    blocking key: a text segment or a rare word. Each wording is compared first with the most
    frequent member (``head``) of each of its blocks, then with the remaining members that outrank
    its best match so far. This avoids pairwise comparisons between variants of the same head.
    """
    ranked = materialize(
        wordings.select("wording", _frequency_sort_key().alias("own"))
        .orderBy("own")
        .withColumn("rank", monotonically_increasing_id())
    )
    rare_word_blocks = materialize(_build_rare_word_blocks(ranked))
    members = materialize(_build_segment_blocks(ranked).unionByName(rare_word_blocks))
    block_heads = members.groupBy("block").agg(F.min("rank").alias("head"))
    probes = materialize(_build_substring_blocks(ranked).unionByName(rare_word_blocks))
    probes = materialize(
        salted_join(probes, block_heads, ["block"], "inner").where("head < rank")
    )
    head_matches = materialize(
        _filter_similar_pairs(probes.selectExpr("rank", "head AS other"), ranked)
    )

    best_matches = head_matches.groupBy("rank").agg(F.min("other").alias("best"))
    unresolved_probes = (
        salted_join(probes, best_matches, ["rank"], hot=NO_HOT_KEYS)
        .withColumn("best", coalesce("best", "rank"))
        .where("head < best")
    )
    hot_keys = find_hot_keys(unresolved_probes, ["block"], _MIN_HOT_BLOCK_ROWS)
    members = members.select(
        "block", struct(*members.drop("block").columns).alias("member")
    )
    candidate_pairs = (
        salted_join(unresolved_probes, members, ["block"], "inner", hot_keys)
        .where("head < member.rank AND member.rank < best")
        .where("size <= member.max_other_size AND member.size <= max_other_size")
        .where("earliest <= member.latest AND member.earliest <= latest")
        .selectExpr("rank", "member.rank AS other")
    )
    matches = head_matches.unionByName(_filter_similar_pairs(candidate_pairs, ranked))
    return matches.select("wording", "leader", lit(0).alias("preference"))


def _filter_similar_pairs(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Keep the (``rank``, ``other``) pairs whose ``wording`` and ``leader`` are similar."""
    pairs = materialize(pairs.distinct())
    parents = ranked.selectExpr("rank AS other", "own AS leader")
    return (
        salted_join(pairs, parents, ["other"], "inner")
        .join(ranked.select("rank", "wording"), "rank")
        .withColumn(
            "is_alike",
            evaluate_once(_are_similar(col("wording"), col("leader.wording"))),
        )
        .where("is_alike")
    )


def _max_edits(size: Column) -> Column:
    """Return the maximum edit distance from a text of this length to a match, even a longer one."""
    return (size / (CHARACTERS_PER_EDIT - 1)).cast("int")


def _segment_width(size: Column) -> Column:
    return (size / (_max_edits(size) + 1)).cast("int")


def _build_segment_blocks(ranked: DataFrame) -> DataFrame:
    """Build blocking keys from ``max_edits + 1`` disjoint segments of each wording.

    For some n, a wording within the edit limit contains segment n unchanged and preceded by n
    edits, so the segment is shifted by at most n positions.
    """
    size = col("own.size")
    segment_index = col("number")
    segments = regexp_extract_all(
        "wording", format_string("(?s)(.{%d})", _segment_width(size))
    )
    exploded_segments = (
        ranked.where(_max_edits(size) > 0)
        .select("rank", size, posexplode(segments).alias("number", "text"))
        .where(segment_index <= _max_edits(col("size")))
    )
    start = segment_index * _segment_width(col("size"))
    return _build_text_blocks(
        exploded_segments, start - segment_index, start + segment_index
    )


def _build_substring_blocks(ranked: DataFrame) -> DataFrame:
    """Build blocking keys from every substring that could be a segment of a similar wording."""
    size = col("own.size")
    candidate_sizes = sequence(size - _max_edits(size), size + _max_edits(size))
    widths = array_distinct(transform(candidate_sizes, _segment_width))
    substrings = regexp_extract_all(
        "wording", format_string("(?s)(?=(.{%d})).", "width")
    )
    exploded_substrings = (
        ranked.where(_max_edits(size) > 0)
        .withColumn("width", explode(widths))
        .select("rank", size, posexplode(substrings).alias("start", "text"))
    )
    return _build_text_blocks(exploded_substrings, col("start"), col("start"))


def _build_text_blocks(
    substrings: DataFrame, min_offset: Column, max_offset: Column
) -> DataFrame:
    """Hash substrings into blocking keys, deduplicated to one row per wording and ``text``."""
    return (
        substrings.groupBy(
            "rank", "size", xxhash64(lit("piece"), "text").alias("block")
        )
        .agg(F.min(min_offset).alias("earliest"), F.max(max_offset).alias("latest"))
        .withColumn("max_other_size", col("size") + _max_edits(col("size")))
    )


def _build_rare_word_blocks(ranked: DataFrame) -> DataFrame:
    """Build blocking keys from each word that could be the rarest shared with a Jaccard match."""
    distinct_words = array_distinct(split("wording", " "))
    words = ranked.select("rank", explode(distinct_words).alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("uses"))
    wording_window = Window.partitionBy("rank")
    size = col("size")
    rarer_word_count = col("rarer")
    return (
        salted_join(words, word_counts, ["word"], "inner")
        .withColumn("size", count("*").over(wording_window).cast("int"))
        .withColumn(
            "rarer", row_number().over(wording_window.orderBy("uses", "word")) - 1
        )
        .where((size - rarer_word_count) / size >= MIN_SHARED_WORDS)
        .select(
            "rank",
            "size",
            xxhash64(lit("word"), "word").alias("block"),
            lit(0).alias("earliest"),
            lit(0).alias("latest"),
            F.round((size - rarer_word_count) / MIN_SHARED_WORDS - rarer_word_count)
            .cast("int")
            .alias("max_other_size"),
        )
    )


def _are_similar(left: Column, right: Column) -> Column:
    words = [split(text, " ") for text in (left, right)]
    jaccard = F.size(array_intersect(*words)) / F.size(array_union(*words))
    max_distance = (greatest(length(left), length(right)) / CHARACTERS_PER_EDIT).cast(
        "int"
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    return (jaccard >= MIN_SHARED_WORDS) | (
        call_function("levenshtein", left, right, max_distance) >= 0
    )


def reason_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reasons after normalizing spelling variants and numbers, giving one row per rule."""
    return count_templates(load_alerts(spark, data_dir))


def reason_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every reason text to its cluster, including texts with typos or appended notes."""
    return cluster_reason_texts(load_alerts(spark, data_dir))
