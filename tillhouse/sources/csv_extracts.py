"""Read directories of CSV extracts whose column names and column order vary.

Every file starts with its own header, and cells are mapped to columns by normalised header name.
Files are read as text, so a large file is split across many tasks. The lines themselves are not
shuffled: only one row per file and per file split is.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.csv_text import parse_cell, header_names, split_cells
from tillhouse.functions.parsing import reformat_as_day_first
from tillhouse.operators.lookup import join_lookups
from tillhouse.operators.numbering import (
    ROWS_PER_PARTITION,
    add_row_numbers,
    row_index_in_partition,
)
from tillhouse.quality.validation import Screened, rejection_reason, typed_columns
from tillhouse.schemas import (
    CSV_SALES_LINES_SCHEMA,
    REJECTED_CSV_FILES_SCHEMA,
    REJECTED_CSV_LINES_SCHEMA,
    SALES_COLUMNS,
)
from tillhouse.sources.csv_records import merge_multiline_records
from tillhouse.sources.scratch import materialise


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a source system whose extracts differ from the defaults.

    Attributes:
        line_separator: the line terminator; by default any of CR, LF and CR LF.
        multiline: whether quoted cells may contain line breaks, which are read as LF. This requires
            a shuffle. A quote inside an unquoted cell is then treated as a literal, and an
            unclosed quoted cell causes the rest of its file to be rejected.
        null_tokens: values, such as ``NA``, that are read as null in addition to the empty cell.
        date_pattern: a Spark pattern, such as ``yyyy-MM-dd``, if dates are not like ``7/3/2020``.
    """

    line_separator: str | None = None
    multiline: bool = False
    null_tokens: tuple[str, ...] = ()
    date_pattern: str | None = None


@dataclass(frozen=True)
class CsvExtract(Screened):
    """Validated CSV files. Their records are the non-empty lines after the header.

    Records are ordered by path and then by ``line_no``. If a file fails header validation, all of
    its records are rejected.

    Attributes:
        files: one row per ``source_file``, with its ``header`` and the header validation result.
    """

    files: DataFrame
    quarantine_table = "csv_lines"

    @property
    def refused_files(self) -> DataFrame:
        """The files whose header is missing a required column or has duplicate column names."""
        return self.files.filter("NOT accepted").select(
            *REJECTED_CSV_FILES_SCHEMA.names
        )

    def rejects(self) -> dict[str, DataFrame]:
        return super().rejects() | {"csv_files": self.refused_files}


def validate_headers(files_df: DataFrame, bare_quotes: bool = False) -> DataFrame:
    """Validate the ``header`` line of each file.

    Adds the normalised ``names``, the required names that are ``missing`` and the names that are
    ``repeated`` (both joined by ``|``), and whether the file is ``accepted``.
    """
    names = col("names")
    missing = array_except(lit(list(SALES_COLUMNS)), names)
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return files_df.withColumn(
        "names", header_names(col("header"), bare_quotes)
    ).withColumns(
        {
            "missing": array_join(missing, "|"),
            "repeated": array_join(array_sort(array_distinct(duplicates)), "|"),
            "accepted": size(missing) + size(duplicates) == 0,
        }
    )


def validate_archived_headers(lines_df: DataFrame) -> DataFrame:
    """Validate headers of files stored as rows of ``file_id``, ``line_no`` and ``line_text``."""
    files_df = lines_df.groupBy("file_id").agg(
        min_by("line_text", "line_no").alias("header"),
        count_if(col("line_text") != "").alias("filled_lines"),
    )
    return validate_headers(files_df).select(
        "file_id",
        array_join("names", "|").alias("names"),
        "missing",
        "repeated",
        "accepted",
        (col("filled_lines") - (col("header") != "").cast("bigint")).alias(
            "data_lines"
        ),
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text source with the file split it came from."""
    split = struct(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("start"),
    )
    return text_df.select(split.alias("split"), col("value").alias("line_text"))


def read_csv_extracts(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> CsvExtract:
    """Read one CSV file, or all files in a directory recursively."""
    text_df = spark.read.text(
        path, lineSep=dialect.line_separator, recursiveFileLookup=True
    )
    return parse_csv_lines(with_split_metadata(text_df), dialect)


def parse_csv_lines(text_df: DataFrame, dialect: Dialect) -> CsvExtract:
    """Parse whole files from :func:`with_split_metadata` output, which must not be shuffled."""

    def with_line_position(df: DataFrame) -> DataFrame:
        return df.select(
            "*", "split.source_file", row_index_in_partition().alias("place")
        )

    is_first_split = col("split.start") == 0
    if dialect.multiline:
        lines_df = merge_multiline_records(with_line_position(text_df))
        first_splits_df = lines_df.filter(is_first_split)
    else:
        # Filter before adding line positions so the predicate can be pushed down to the scan.
        lines_df = with_line_position(text_df).withColumn("is_unclosed", lit(False))
        first_splits_df = with_line_position(text_df.filter(is_first_split))
    header = min_by("line_text", "place").alias("header")
    headers_df = first_splits_df.groupBy("source_file").agg(header)
    files_df = materialise(validate_headers(headers_df, bare_quotes=dialect.multiline))
    parsed_df = _add_line_numbers(
        materialise(_parse_lines(lines_df, files_df, dialect))
    )
    is_valid = col("reason").isNull()
    records_df = parsed_df.filter(
        (col("line_no") > 1) & (is_valid | (col("line_text") != ""))
    )
    return CsvExtract(
        records=records_df,
        lines=parsed_df.filter(is_valid).select(
            "row_id", *CSV_SALES_LINES_SCHEMA.names
        ),
        rejected=records_df.filter(~is_valid).select(*REJECTED_CSV_LINES_SCHEMA.names),
        files=files_df,
    )


def _parse_lines(
    lines_df: DataFrame, files_df: DataFrame, dialect: Dialect
) -> DataFrame:
    """Parse lines into typed columns; invalid lines keep their text and get a rejection reason."""
    column_mappings_df = files_df.select(
        "source_file",
        "accepted",
        size("names").alias("width"),
        transform(
            lit(list(SALES_COLUMNS)),
            lambda name: array_position("names", name).cast("int") - 1,
        ).alias("indexes"),
    )
    columns = {
        name: parse_cell(get("cells", get("indexes", index)), dialect.null_tokens)
        for index, name in enumerate(SALES_COLUMNS)
    }
    if dialect.date_pattern:
        columns["order_date"] = reformat_as_day_first(
            columns["order_date"], dialect.date_pattern
        )
    reason = (
        when(~col("accepted"), "refused_file")
        .when(col("is_unclosed"), "unclosed_quote")
        .when(col("cells").isNull(), "bad_quoting")
        .when(size("cells") != col("width"), "bad_cell_count")
        .otherwise(rejection_reason())
    )
    is_valid = col("reason").isNull()
    return (
        join_lookups(lines_df, {"source_file": column_mappings_df})
        .withColumn(
            "cells", split_cells(col("line_text"), bare_quotes=dialect.multiline)
        )
        .withColumns(columns)
        .withColumn("reason", reason)
        .withColumns(
            {name: when(is_valid, cell) for name, cell in typed_columns().items()}
        )
        .withColumn("line_text", when(~is_valid, col("line_text")))
        .select("split", "place", *SALES_COLUMNS, "reason", "line_text")
    )


def _add_line_numbers(parsed_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``row_id``, derived from the line count of each file split."""
    counts_df = parsed_df.groupBy("split").agg(
        count("*").alias("lines"), F.min("place").alias("first_place")
    )
    file_window = Window.partitionBy("split.source_file").orderBy("split.start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    offsets_df = counts_df.select(
        "split", (lines_before + 1 - col("first_place")).alias("shift")
    )
    return join_lookups(
        parsed_df, {"split": add_row_numbers(offsets_df, "split_no", ["split"])}
    ).withColumns(
        {
            "source_file": col("split.source_file"),
            "line_no": col("place") + col("shift"),
            "row_id": col("split_no") * ROWS_PER_PARTITION + col("place"),
        }
    )
