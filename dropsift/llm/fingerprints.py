"""Fingerprint documents with invertible Bloom lookup tables (IBLTs) of their paragraphs, using only column expressions.

A sketch has three hash tables of ``width`` cells. Each paragraph digest is inserted into one cell per table, updating
a count, an XOR of digests and an XOR of checksums. Subtracting one sketch from another cancels shared paragraphs.
The difference is decoded by peeling: a pure cell (one with a single digest) yields that digest, and removing it from
its other cells can make those pure too.

Only non-empty cells are stored, sorted by index. A paragraph is a non-blank line with surrounding ASCII whitespace
trimmed. Paragraph order and duplicates are ignored, and null is treated as empty text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsift.llm.columns import (
    let,
    null_to_empty,
    alias_input_columns,
    restore_columns_with_results,
)
from dropsift.operators.planning import with_columns_no_inline

DEFAULT_SKETCH_WIDTH = 16

_NUM_HASH_TABLES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_PEELING_ROUNDS = 48
_CELL_SCHEMA = "struct<cell: long, count: long, digests: long, checks: int>"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.transform(
        F.split(null_to_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\v\f\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


def build_sketch(digests: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a sketch from an array of distinct digests. It has at most ``3 * width`` cells regardless of input size."""
    return _sum_cell_entries(_build_cell_entries(digests, 1, F.lit(width)))


def format_sketch(cells: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Serialize a sketch as its width followed by the four fields of each cell in hexadecimal."""
    cell_strings = F.transform(
        cells,
        lambda cell: F.concat_ws(":", *(F.hex(value) for value in _numbers(cell))),
    )
    return F.concat_ws(" ", F.lit(str(width)), cell_strings)


def parse_sketch(fingerprint: Column | str) -> Column:
    """Parse a sketch serialized by ``format_sketch``."""

    def parse_cell(fields: Column) -> Column:
        cell_id, count, digests, checksums = (
            F.conv(fields[index], 16, -10).cast("long") for index in range(4)
        )
        return _build_cell(
            cell_id,
            count,
            digests,
            F.shiftright(F.shiftleft(checksums, 32), 32).cast("int"),
        )

    cell_strings = F.filter(F.split(fingerprint, " "), lambda _, index: index > 0)
    return F.transform(cell_strings, lambda cell: let(F.split(cell, ":"), parse_cell))


def sketch_difference(
    old: Column, new: Column, width: Column | int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Decode the ``removed`` and ``added`` digests between two sketches of the same width.

    ``complete`` is true if the difference was fully decoded, which is nearly always the case when fewer than
    ``width`` paragraphs differ. ``likeness`` is the Jaccard similarity of the two paragraph sets (1 if both are
    empty), or null if decoding is incomplete.
    """
    width = F.lit(width)

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def build_state(
        cells: Column, removed: Column, added: Column, active: Column
    ) -> Column:
        return F.struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            active.alias("active"),
        )

    def peel(state: Column, pure_digests: Column) -> Column:
        removed, added = pure_digests[0], pure_digests[1]
        cells = _sum_cell_entries(
            F.concat(
                state["cells"],
                _build_cell_entries(removed, -1, width),
                _build_cell_entries(added, 1, width),
            )
        )
        found_any = F.size(removed) + F.size(added) > 0
        return build_state(
            cells,
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
            found_any,
        )

    def run_peeling_round(state: Column, _: Column) -> Column:
        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        should_continue = state["active"] & (F.size(state["cells"]) > 0)
        return F.when(
            should_continue, let(pure_digests, lambda digests: peel(state, digests))
        ).otherwise(state)

    negated = F.transform(
        new,
        lambda cell: _build_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)),
        build_state(
            _sum_cell_entries(F.concat(old, negated)).cast(f"array<{_CELL_SCHEMA}>"),
            _empty_digest_array(),
            _empty_digest_array(),
            F.lit(True),
        ),
        run_peeling_round,
        lambda state: _build_diff_result(
            state["removed"],
            state["added"],
            F.size(state["cells"]) == 0,
            width,
            _count_digests(old),
        ),
    )


def compare_versions(
    df: DataFrame,
    text_col: str,
    other_cols: list[str],
    width: int = DEFAULT_SKETCH_WIDTH,
) -> DataFrame:
    """Compare the text in ``text_col`` with each of ``other_cols`` using their sketches.

    Adds ``<name>_fingerprint`` for every compared column and ``<name>_change`` for each of ``other_cols``. A change
    holds the sorted ``removed`` and ``added`` digests, the ``complete`` flag, the final ``width``, and the
    ``likeness`` from ``sketch_difference``. If peeling stalls, both sketches are rebuilt at four times the width.

    Rows are processed independently, so ids, ties and duplicates have no effect. Existing columns with the output
    names are overwritten.
    """
    names = [text_col, *other_cols]
    aliased_df, input_cols = alias_input_columns(df)
    digests_df = with_columns_no_inline(
        aliased_df,
        digests=F.array(*(paragraph_digests(input_cols[name]) for name in names)),
    )
    sketches_df = with_columns_no_inline(
        digests_df,
        sketches=F.transform("digests", lambda digests: build_sketch(digests, width)),
    )

    def diff_version(other_index: Column) -> Column:
        initial_diff = sketch_difference(
            F.col("sketches")[0], F.col("sketches")[other_index], width
        )
        return _diff_with_retries(
            initial_diff, F.col("digests")[0], F.col("digests")[other_index]
        )

    changes_df = with_columns_no_inline(
        sketches_df,
        changes=F.transform(F.lit(list(range(1, len(names)))), diff_version),
    )
    result_cols = {
        f"{name}_fingerprint": format_sketch(F.col("sketches")[i], width)
        for i, name in enumerate(names)
    }
    result_cols |= {
        f"{name}_change": F.col("changes")[i] for i, name in enumerate(other_cols)
    }
    return restore_columns_with_results(changes_df, input_cols, result_cols)


def _diff_with_retries(initial_diff: Column, old: Column, new: Column) -> Column:
    """Diff two digest arrays, retrying with wider sketches until decoding completes or attempts run out."""

    def diff_at_width(width: Column) -> Column:
        return let(
            build_sketch(old, width),
            lambda cells: sketch_difference(cells, build_sketch(new, width), width),
        )

    return F.aggregate(
        F.sequence(F.lit(2), F.lit(_MAX_ATTEMPTS)),
        initial_diff,
        lambda diff, _: F.when(diff["complete"], diff).otherwise(
            let(diff["width"] * _WIDTH_GROWTH_FACTOR, diff_at_width)
        ),
    )


def _count_digests(cells: Column) -> Column:
    """Return the number of digests in a sketch."""
    return (
        F.aggregate(
            cells["count"], F.lit(0).cast("long"), lambda total, count: total + count
        )
        / _NUM_HASH_TABLES
    )


def _build_diff_result(
    removed: Column, added: Column, complete: Column, width: Column, old_size: Column
) -> Column:
    similarity = let(
        old_size,
        lambda size: F.try_divide(size - F.size(removed), size + F.size(added)),
    )
    return F.struct(
        F.sort_array(removed).alias("removed"),
        F.sort_array(added).alias("added"),
        complete.alias("complete"),
        width.cast("long").alias("width"),
        F.when(complete, F.coalesce(similarity, F.lit(1.0))).alias("likeness"),
    )


def _empty_digest_array() -> Column:
    return F.array().cast("array<long>")


def _build_cell(
    cell_id: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        cell_id.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _numbers(cell: Column) -> list[Column]:
    return [cell["cell"], cell["count"], cell["digests"], cell["checks"]]


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry per digest and hash table. The width seeds the hash, so a retry rehashes the digests."""
    width, count = width.cast("long"), F.lit(count).cast("long")

    def hash_to_cells(digest: Column) -> Column:
        cell_ids = (
            F.pmod(F.xxhash64(digest, width + table), width) * _NUM_HASH_TABLES + table
            for table in range(_NUM_HASH_TABLES)
        )
        return F.array(
            *(
                _build_cell(cell_id, count, digest, F.hash(digest))
                for cell_id in cell_ids
            )
        )

    return F.flatten(F.transform(digests, hash_to_cells))


def _sum_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell and drop empty cells. Sorting first keeps the cost near linear."""

    def merge(acc: Column, entry: Column) -> Column:
        digests, checksums = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        )
        return _build_cell(
            acc["cell"], acc["count"] + entry["count"], digests, checksums
        )

    def aggregate_by_cell(sorted_entries: Column) -> Column:
        def sum_run(first: Column, last: Column) -> Column:
            merged = F.aggregate(
                F.sequence(first + 1, last),
                sorted_entries[first],
                lambda acc, i: merge(acc, sorted_entries[i]),
            )
            return F.when(first == last, sorted_entries[first]).otherwise(merged)

        def sum_runs(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda last, i: sum_run(
                    F.coalesce(F.get(run_ends, i - 1) + 1, F.lit(0)), last
                ),
            )

        def mark_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, index + 1)["cell"]),
                index,
            )

        return let(F.array_compact(F.transform(sorted_entries, mark_run_end)), sum_runs)

    return F.filter(
        let(F.sort_array(entries), aggregate_by_cell),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )
