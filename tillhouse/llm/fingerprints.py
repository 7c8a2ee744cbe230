"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

The method follows Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?" (SIGCOMM
2011). Each paragraph's digest is added to three cells of a sketch. Subtracting one version's sketch
from another's cancels all shared paragraphs, however many there are. A pure cell holds a single
digest, which can be recovered and removed to expose more pure cells. If this peeling stalls,
the difference exceeds the sketch's capacity and decoding is retried with a larger sketch.

A sketch is stored as a sorted array of its non-empty cells. Everything runs as per-row column
expressions, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import let, positions_in, equal_value_spans
from tillhouse.llm.corpus import text_or_empty, row_struct

_NUM_HASHES = 3
_SKETCH_GROWTH_FACTOR = 4
# Enough for the sketch to exceed the paragraph count of the longest string Spark can hold.
_MAX_RETRIES = 16
# A large enough sketch peels in about log log n passes; slower ones are retried at a larger width.
_PEELING_PASSES = 24


def fingerprint_documents(docs: DataFrame, width: int = 16) -> DataFrame:
    """Return ``document`` and its ``fingerprint``, a ``3 * width``-cell sketch serialized as text.

    A paragraph is a non-empty line. Texts with the same paragraphs have the same fingerprint,
    regardless of paragraph order. A null or empty text produces an empty sketch.
    """
    sketch = _build_sketch(paragraph_digests(text_or_empty()), lit(width))
    return docs.select(
        row_struct(), _serialize_sketch(sketch, width).alias("fingerprint")
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of the same width without their source texts.

    Returns a struct with the digests of the ``removed`` and ``added`` paragraphs, and whether those
    lists are ``complete``. If they are not, both versions need wider fingerprints.
    """
    width = substring_index(old, ":", 1).cast("bigint")
    return _peel_sketch(
        _merge_cells(
            concat(_parse_fingerprint(old), _negate_sketch(_parse_fingerprint(new)))
        ),
        width,
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], width: int = 16
) -> DataFrame:
    """Compare each row's ``text`` with the other versions of it in ``version_cols``.

    Returns ``document``, its ``fingerprint``, and a struct named after each version column with its
    ``fingerprint``, the ``removed`` and ``added`` paragraph digests, the number of ``retries``, and
    ``likeness``, the paragraph-level Jaccard similarity (1 if neither version has paragraphs).
    Rows are processed independently, so ids and duplicate rows do not matter.
    """
    texts = array(*(text_or_empty(name) for name in ("text", *version_cols)))

    def build_profile(digests: Column) -> Column:
        return struct(
            digests.alias("digests"), _build_sketch(digests, lit(width)).alias("sketch")
        )

    def build_report(old: Column, new: Column, diff: Column) -> Column:
        intersection_size = size(old["digests"]) - size(diff["removed"])
        union_size = size(old["digests"]) + size(diff["added"])
        return struct(
            _serialize_sketch(new["sketch"], width).alias("fingerprint"),
            *(diff[name].alias(name) for name in ("removed", "added", "retries")),
            coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                "likeness"
            ),
        )

    baseline = col("profiles")[0]
    versions = F.slice("profiles", 2, len(version_cols))
    return (
        docs.select(row_struct(), transform(texts, paragraph_digests).alias("digests"))
        .withColumn("profiles", transform("digests", build_profile))
        .withColumn(
            "changes",
            transform(versions, lambda new: _decode_difference(baseline, new, width)),
        )
        .withColumn(
            "reports",
            zip_with(
                versions, "changes", lambda new, diff: build_report(baseline, new, diff)
            ),
        )
        .select(
            "document",
            _serialize_sketch(baseline["sketch"], width).alias("fingerprint"),
            *(col("reports")[i].alias(name) for i, name in enumerate(version_cols)),
        )
    )


def paragraph_digests(text: Column) -> Column:
    """Hash each paragraph with ``xxhash64``; its k-th duplicate gets ``xxhash64(digest, k)``."""
    paragraphs = array_remove(split(text, "\n"), "")

    def rehash_duplicates(hashes: Column) -> Column:
        def get_digest(i: Column, start: Column) -> Column:
            return when(i == start, hashes[i]).otherwise(xxhash64(hashes[i], i - start))

        return flatten(
            transform(
                equal_value_spans(hashes),
                lambda span: transform(
                    positions_in(span), lambda i: get_digest(i, span["start"])
                ),
            )
        )

    return let(
        sort_array(transform(paragraphs, lambda x: xxhash64(x))), rehash_duplicates
    )


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build a cell from its index, digest count, and the XORs of its digests and checksums."""
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _build_cell_entries(digests: Column, width: Column, count: int) -> Column:
    """Build one unmerged cell per digest and hash function."""

    def build_cells(digest: Column) -> Column:
        def build_cell(hash_index: Column) -> Column:
            cell_index = hash_index * width + pmod(xxhash64(digest, hash_index), width)
            return _make_cell(cell_index, lit(count), digest, _checksum(digest))

        return transform(lit(list(range(_NUM_HASHES))), build_cell)

    return flatten(transform(digests, build_cells))


def _merge_cells(cells: Column) -> Column:
    """Build a sketch by merging cells with the same index and dropping empty ones."""

    def add_cells(left: Column, right: Column) -> Column:
        return _make_cell(
            right["place"],
            left["count"] + right["count"],
            left["digests"].bitwiseXOR(right["digests"]),
            left["checks"].bitwiseXOR(right["checks"]),
        )

    def aggregate_by_index(sorted_cells: Column) -> Column:
        zero = lit(0).cast("bigint")
        empty = _make_cell(zero, lit(0), zero, zero)
        return transform(
            equal_value_spans(sorted_cells["place"]),
            lambda span: aggregate(
                positions_in(span),
                empty,
                lambda acc, i: add_cells(acc, sorted_cells[i]),
            ),
        )

    return F.filter(
        let(sort_array(cells), aggregate_by_index),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _merge_cells(_build_cell_entries(digests, width, 1))


def _negate_sketch(sketch: Column) -> Column:
    return transform(
        sketch,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )


def _peel_sketch(difference: Column, width: Column) -> Column:
    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            made_progress.alias("is_moving"),
        )

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checks"] == _checksum(cell["digests"])
            )

        return array_distinct(F.filter(cells, is_pure)["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(recovered: Column) -> Column:
            removed, added = recovered[0], recovered[1]
            inverse_cells = concat(
                _build_cell_entries(removed, width, -1),
                _build_cell_entries(added, width, 1),
            )
            return make_state(
                _merge_cells(concat(state["cells"], inverse_cells)),
                concat(state["removed"], removed),
                concat(state["added"], added),
                size(removed) + size(added) > 0,
            )

        recovered = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(state["is_moving"], let(recovered, remove_digests)).otherwise(state)

    def finalize(state: Column) -> Column:
        return struct(
            state["removed"].alias("removed"),
            state["added"].alias("added"),
            (size(state["cells"]) == 0).alias("complete"),
        )

    empty = array().cast("array<bigint>")
    initial_state = make_state(difference, empty, empty, lit(True))
    return aggregate(
        array_repeat(lit(0), _PEELING_PASSES), initial_state, peel_once, finalize
    )


def _decode_difference(old: Column, new: Column, width: int) -> Column:
    """Decode the difference of two profiles' sketches, retrying with wider ones until complete."""

    def try_decode(previous: Column, retries: Column) -> Column:
        retry_width = (F.pow(_SKETCH_GROWTH_FACTOR, retries) * width).cast("bigint")
        stored = concat(old["sketch"], _negate_sketch(new["sketch"]))
        rebuilt = concat(
            _build_cell_entries(old["digests"], retry_width, 1),
            _build_cell_entries(new["digests"], retry_width, -1),
        )
        decoded = _peel_sketch(
            _merge_cells(when(retries == 0, stored).otherwise(rebuilt)), retry_width
        )
        with_retries = let(decoded, lambda result: result.withField("retries", retries))
        return when(previous["complete"], previous).otherwise(with_retries)

    initial_state = lit(None).cast(
        "struct<removed:array<bigint>,added:array<bigint>,complete:boolean,retries:int>"
    )
    return aggregate(sequence(lit(0), lit(_MAX_RETRIES)), initial_state, try_decode)


def _serialize_sketch(sketch: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ".", *(F.hex(cell[f]) for f in ("place", "count", "digests", "checks"))
        )

    return concat(lit(f"{width}:"), array_join(transform(sketch, serialize_cell), ","))


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(serialized: Column) -> Column:
        index, count, digest_xor, checksum_xor = (
            conv(split(serialized, r"\.")[i], 16, -10).cast("bigint") for i in range(4)
        )
        return _make_cell(index, count.cast("int"), digest_xor, checksum_xor)

    cells = array_remove(split(substring_index(fingerprint, ":", -1), ","), "")
    return transform(cells, parse_cell)
