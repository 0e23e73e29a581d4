"""Document fingerprints for recovering the paragraph-level difference between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011): a sketch
of the digests of a text's distinct paragraphs. Each digest is hashed to one cell in each of three
rows. A cell stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two
sketches cancels all shared paragraphs. A pure cell, with only one digest left, can be decoded, and
peeling that digest from its other cells exposes more pure cells. If peeling stalls, the sketches
are rebuilt at four times the width.

Each digest maps to the hashes of its paragraph's prefix and suffix. A local edit leaves at least
one of them unchanged, so the decoded values distinguish an edited paragraph from an unrelated one.

All operations are per-row expressions of built-in functions and need no shuffle. A sketch is a
sorted array of its non-empty cells, so cost scales with the paragraph count, not the width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    left,
    lit,
    pmod,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.columns import let, named, text_or_empty, pack_row

PARAGRAPH_BREAK = "\n"
DEFAULT_SKETCH_WIDTH = 32

_AFFIX_CHARS = 16
# A paragraph's prefix and suffix hashes are packed into one 64-bit integer.
_SUFFIX_MASK = (1 << 32) - 1
_PREFIX_MASK = ~_SUFFIX_MASK

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
# The last attempt has 4**15 times as many cells as the first, far beyond any paragraph count.
_MAX_ATTEMPTS = 16
# A sketch that needs more steps is near capacity, so retrying with a wider one is faster.
_PEELING_STEPS = 12

_CELL_FIELDS = ("cell", "count", "digests", "checks", "ends")
_SKETCH_TYPE = (
    "array<struct<cell: long, count: long, digests: long, checks: long, ends: long>>"
)
_ENTRIES_TYPE = "array<struct<digest: long, ends: long, sign: long>>"
_DIFFERENCE_TYPE = (
    "struct<removed: array<long>, added: array<long>, complete: boolean, kept_ends: long,"
    " width: long>"
)


def paragraph_entries(text: Column, separator: str = PARAGRAPH_BREAK) -> Column:
    """Return the ``digest`` and ``ends`` of each distinct trimmed paragraph; empty for null text."""
    parts = split(coalesce(text, lit("")), separator)
    paragraphs = array_remove(transform(parts, lambda part: _trim_paragraph(part)), "")
    return transform(
        array_distinct(paragraphs),
        lambda paragraph: _make_entry(
            xxhash64(paragraph), _hash_affixes(paragraph), lit(1)
        ),
    )


def build_sketch(entries: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a sketch of at most ``3 * width`` cells from any number of distinct entries."""
    return _merge_cells(_entries_to_cells(entries, lit(width)))


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch as a string like ``3.1.9F.C2.7 2A.1.9F.C2.7``; empty if it has no cells."""
    cells = transform(
        sketch,
        lambda cell: concat_ws(".", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return array_join(cells, " ")


def deserialize_sketch(text: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        indices = range(len(_CELL_FIELDS))
        return _make_cell(*(conv(fields[i], 16, -10).cast("bigint") for i in indices))

    cells = array_remove(split(text, " "), "")
    return transform(cells, lambda cell: let(split(cell, r"\."), parse_cell))


def subtract_and_peel(
    old: Column, new: Column, width: Column | int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Decode the sorted ``removed`` and ``added`` digests using only the two sketches.

    ``kept_ends`` counts the prefixes and suffixes shared by removed and added paragraphs.
    If ``complete`` is false, the sketches were too narrow and the difference is partial.
    """
    width = lit(width).cast("bigint")
    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))

    def make_state(sketch: Column, decoded: Column, is_stalled: Column) -> Column:
        sketch = sketch.cast(_SKETCH_TYPE).alias("table")
        decoded = decoded.cast(_ENTRIES_TYPE).alias("found")
        return struct(sketch, decoded, is_stalled.alias("stuck"))

    def peel(state: Column, _: Column) -> Column:
        def remove_entries(pure_entries: Column) -> Column:
            negated_entries = transform(
                pure_entries, lambda entry: entry.withField("sign", -entry["sign"])
            )
            sketch = _merge_cells(
                concat(state["table"], _entries_to_cells(negated_entries, width))
            )
            peeled_state = make_state(
                sketch, concat(state["found"], pure_entries), lit(False)
            )
            stalled_state = state.withField("stuck", lit(True))
            return when(size(pure_entries) > 0, peeled_state).otherwise(stalled_state)

        is_done = state["stuck"] | (size(state["table"]) == 0)
        return when(is_done, state).otherwise(
            let(_pure_entries(state["table"]), remove_entries)
        )

    def build_difference(state: Column) -> Column:
        removed = F.filter(state["found"], lambda entry: entry["sign"] > 0)
        added = F.filter(state["found"], lambda entry: entry["sign"] < 0)
        digests = (sort_array(entries["digest"]) for entries in (removed, added))
        num_shared_affixes = size(
            array_intersect(_split_affix_hashes(removed), _split_affix_hashes(added))
        )
        is_complete = size(state["table"]) == 0
        return struct(*digests, is_complete, num_shared_affixes, width).cast(
            _DIFFERENCE_TYPE
        )

    initial_state = make_state(_merge_cells(concat(old, negated)), array(), lit(False))
    return aggregate(
        sequence(lit(1), lit(_PEELING_STEPS)), initial_state, peel, build_difference
    )


def sketch_version(
    text: Column, separator: str = PARAGRAPH_BREAK, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Return a text's paragraph ``entries`` and sketch (``table``) for reuse across comparisons."""
    return let(
        paragraph_entries(text, separator),
        lambda entries: struct(
            entries.alias("entries"), build_sketch(entries, width).alias("table")
        ),
    )


def recover_difference(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Run ``subtract_and_peel`` on two ``sketch_version`` columns, widening until it completes.

    The result includes the final ``width`` and ``likeness``, the Jaccard similarity of the two
    paragraph sets, where each unchanged prefix or suffix counts as a third of a shared paragraph.
    It is 1 only if both versions have the same paragraphs or both are empty.
    """

    def try_decode(previous: Column, attempt_width: Column) -> Column:
        sketches = (
            when(attempt_width == width, version["table"]).otherwise(
                build_sketch(version["entries"], attempt_width)
            )
            for version in (old, new)
        )
        return when(previous["complete"], previous).otherwise(
            subtract_and_peel(*sketches, attempt_width)
        )

    def add_similarity(diff: Column) -> Column:
        overlap = size(old["entries"]) - size(diff["removed"]) + diff["kept_ends"] / 3
        similarity = try_divide(
            overlap, size(old["entries"]) + size(new["entries"]) - overlap
        )
        return diff.withField("likeness", coalesce(similarity, lit(1.0)))

    widths = lit(
        [width * _WIDTH_GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
    ).cast("array<bigint>")
    return aggregate(
        widths, lit(None).cast(_DIFFERENCE_TYPE), try_decode, add_similarity
    )


def compare_versions(
    docs: DataFrame,
    base_col: str,
    *other_cols: str,
    separator: str = PARAGRAPH_BREAK,
    width: int = DEFAULT_SKETCH_WIDTH,
) -> DataFrame:
    """Add ``NAME_fingerprint`` for each text column and ``NAME_difference`` against ``base_col``.

    See ``recover_difference`` for the difference fields. Rows are processed independently and
    without truncation. Null text is treated as empty, and paragraph order and duplicates are
    ignored. Existing columns with the output names are replaced.
    """
    text_cols = [base_col, *other_cols]
    versions = [
        sketch_version(text_or_empty(name), separator, width).alias(f"version_{i}")
        for i, name in enumerate(text_cols)
    ]
    output_cols = {}
    for i, name in enumerate(text_cols):
        version = col(f"version_{i}")
        output_cols[f"{name}_fingerprint"] = serialize_sketch(version["table"])
        if i:
            output_cols[f"{name}_difference"] = recover_difference(
                col("version_0"), version, width
            )
    sketched = docs.select(pack_row(docs.drop(*output_cols)), *versions)
    compared = sketched.select(
        "row", *(value.alias(name) for name, value in output_cols.items())
    )
    return compared.select("row.*", *map(named, output_cols))


def _trim_paragraph(paragraph: Column) -> Column:
    return btrim(paragraph, lit(" \t\r"))


def _hash_affixes(paragraph: Column) -> Column:
    prefix_hash = xxhash64(left(paragraph, lit(_AFFIX_CHARS))).bitwiseAND(_PREFIX_MASK)
    suffix_hash = xxhash64(right(paragraph, lit(_AFFIX_CHARS))).bitwiseAND(_SUFFIX_MASK)
    return prefix_hash.bitwiseOR(suffix_hash)


def _split_affix_hashes(entries: Column) -> Column:
    """Unpack the entries' prefix and suffix hashes into a flat array."""

    def unpack(affixes: Column) -> Column:
        return array(affixes.bitwiseAND(_PREFIX_MASK), affixes.bitwiseAND(_SUFFIX_MASK))

    return flatten(transform(entries["ends"], unpack))


def _make_entry(digest: Column, affixes: Column, sign: Column) -> Column:
    return struct(
        digest.alias("digest"), affixes.alias("ends"), sign.cast("bigint").alias("sign")
    )


def _make_cell(*fields: Column) -> Column:
    return struct(
        *(field.alias(name) for field, name in zip(fields, _CELL_FIELDS, strict=True))
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _entries_to_cells(entries: Column, width: Column) -> Column:
    """Map each entry to its three cells, without merging collisions."""
    rows = range(_NUM_HASHES)
    return let(
        entries, lambda bound: concat(*(_row_cells(bound, row, width) for row in rows))
    )


def _row_cells(entries: Column, row: int, width: Column) -> Column:
    def to_cell(entry: Column) -> Column:
        digest = entry["digest"]
        cell_index = pmod(xxhash64(digest, lit(row)), width) + row * width
        return _make_cell(
            cell_index, entry["sign"], digest, _checksum(digest), entry["ends"]
        )

    return transform(entries, to_cell)


def _merge_cells(cells: Column) -> Column:
    """Merge cells with the same index and drop those that cancel out."""

    def merge_sorted(sorted_cells: Column) -> Column:
        def add_cell(acc: Column, i: Column) -> Column:
            return _make_cell(
                acc["cell"],
                acc["count"] + sorted_cells[i]["count"],
                acc["digests"].bitwiseXOR(sorted_cells[i]["digests"]),
                acc["checks"].bitwiseXOR(sorted_cells[i]["checks"]),
                acc["ends"].bitwiseXOR(sorted_cells[i]["ends"]),
            )

        def reduce_runs(run_starts: Column) -> Column:
            def reduce_run(start: Column, run_index: Column) -> Column:
                last = coalesce(get(run_starts, run_index + 1), size(sorted_cells)) - 1
                merged_cell = aggregate(
                    sequence(start + 1, last), sorted_cells[start], add_cell
                )
                return when(last == start, sorted_cells[start]).otherwise(merged_cell)

            return transform(run_starts, reduce_run)

        def is_run_start(i: Column) -> Column:
            return (i == 0) | (sorted_cells[i]["cell"] != sorted_cells[i - 1]["cell"])

        run_starts = F.filter(transform(sorted_cells, lambda _, i: i), is_run_start)
        return let(run_starts, reduce_runs)

    merged_cells = let(sort_array(cells), merge_sorted)
    return F.filter(
        merged_cells, lambda cell: (cell["checks"] != 0) | (cell["count"] != 0)
    )


def _pure_entries(sketch: Column) -> Column:
    """Return the distinct entries of pure (single-entry) cells, verified by checksum."""
    pure_cells = F.filter(
        sketch,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (cell["checks"] == _checksum(cell["digests"])),
    )
    entries = transform(
        pure_cells,
        lambda cell: _make_entry(cell["digests"], cell["ends"], cell["count"]),
    )

    def deduplicate(sorted_entries: Column) -> Column:
        def is_first_occurrence(entry: Column, i: Column) -> Column:
            return (i == 0) | (entry["digest"] != sorted_entries[i - 1]["digest"])

        return F.filter(sorted_entries, is_first_occurrence)

    # On structs, array_distinct would take quadratic time.
    return let(sort_array(entries), deduplicate)
