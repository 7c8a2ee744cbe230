"""Reassemble CSV records whose quoted cells contain line breaks, including across file splits.

Spark's built-in multiline mode reads a whole file in one task. Here each line is parsed
speculatively for both initial quote states: outside and inside quotes. Composing the per-line state
transitions gives two candidate parses of each file split. Composing the splits of a file, which
always starts outside quotes, then determines which candidate is correct.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.csv_text import ends_in_quotes, strip_byte_order_mark
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise

# Also used to index arrays with one value per initial state: 0 is outside quotes, 1 is inside.
_INITIAL_QUOTE_STATES = (0, 1)


def merge_multiline_records(text_df: DataFrame) -> DataFrame:
    """Merge each record into its first line, leaving its other lines empty to preserve numbering.

    A record may span any number of lines. One that is still open at the end of its file is not
    merged, since it may be most of the file; its lines are flagged ``is_unclosed`` instead.

    Args:
        text_df: lines with their ``source_file``, file ``split`` and position in it (``place``).
    """
    lines_df = with_record_index(text_df)
    fragments = sort_array(collect_list(struct("split", "place", "line_text")))
    merged_df = (
        lines_df.filter("(was_open OR is_open) AND NOT is_unclosed")
        .groupBy("source_file", "record", "is_unclosed")
        .agg(
            fragments[0]["split"].alias("split"),
            fragments[0]["place"].alias("place"),
            array_join(fragments["line_text"], "\n").alias("line_text"),
        )
    )
    remaining_df = lines_df.filter("was_open OR NOT is_open OR is_unclosed").withColumn(
        "line_text", expr("if(was_open AND NOT is_unclosed, '', line_text)")
    )
    return merged_df.unionByName(remaining_df.select(merged_df.columns)).drop("record")


def with_record_index(text_df: DataFrame) -> DataFrame:
    """Add each line's zero-based ``record`` index in its file, and the ``is_unclosed`` flag.

    ``was_open`` and ``is_open`` indicate whether a quoted cell is open before and after the line.
    """
    lines_df = materialise(_with_quote_states(text_df))
    parse_state = col("readings")[col("beginning")]
    record_index = col("records_before") + parse_state["records_before"]
    return join_lookups(
        lines_df, {"split": materialise(_compute_split_start_states(lines_df))}
    ).select(
        *text_df.columns,
        record_index.alias("record"),
        (record_index == col("records_in_file")).alias("is_unclosed"),
        (parse_state["was_open"] == 1).alias("was_open"),
        (parse_state["is_open"] == 1).alias("is_open"),
    )


def _is_quote_open_after(
    end_states: Column, window: WindowSpec, initial_state: int
) -> Column:
    """Return the quote state after each text segment in the window; 1 is inside quotes.

    Each segment either preserves, toggles or sets the state.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggles = count_if(end_states[0] > end_states[1]).over(running_window)
    last_set = last(
        when(end_states[0] == end_states[1], end_states[0] + toggles), ignorenulls=True
    ).over(running_window)
    return ((coalesce(last_set, lit(initial_state)) + toggles) % 2).cast("int")


def _with_quote_states(text_df: DataFrame) -> DataFrame:
    split_window = Window.partitionBy("split").orderBy("place")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    line = col("line_text")
    is_first = row_number().over(split_window) == 1
    line_without_bom = when(
        is_first & (col("split.start") == 0), strip_byte_order_mark(line)
    )
    end_states = (
        ends_in_quotes(col("meant"), bool(state)).cast("int")
        for state in _INITIAL_QUOTE_STATES
    )
    states = (
        _is_quote_open_after(col("ends"), split_window, state)
        for state in _INITIAL_QUOTE_STATES
    )

    def build_parse_state(initial_state: int) -> Column:
        is_open = col("states")[initial_state]
        return struct(
            lag(is_open, 1, initial_state).over(split_window).alias("was_open"),
            is_open.alias("is_open"),
            count_if(is_open == 0).over(preceding_window).alias("records_before"),
        )

    return (
        text_df.withColumn("meant", line_without_bom.otherwise(line))
        .select(*text_df.columns, array(*end_states).alias("ends"))
        .withColumn("states", array(*states))
        .select(
            *text_df.columns,
            array(*map(build_parse_state, _INITIAL_QUOTE_STATES)).alias("readings"),
        )
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's initial quote state, record offset and its file's closed record count."""
    file_window = Window.partitionBy("split.source_file")
    ordered_window = file_window.orderBy("split.start")
    last_line = col("last")[col("beginning")]
    record_count = last_line["records_before"] + 1 - last_line["is_open"]
    return (
        lines_df.groupBy("split")
        .agg(max_by("readings", "place").alias("last"))
        .withColumn(
            "is_open", _is_quote_open_after(col("last.is_open"), ordered_window, 0)
        )
        .withColumn("beginning", lag("is_open", 1, 0).over(ordered_window))
        .select(
            "split",
            "beginning",
            (F.sum(record_count).over(ordered_window) - record_count).alias(
                "records_before"
            ),
            F.sum(record_count).over(file_window).alias("records_in_file"),
        )
    )
