"""Parse cells and header names from CSV records with RFC 4180 quoting.

Spark's CSV source applies one header to every file in a directory and silently repairs malformed
quoting. Extracts need per-file headers and no repairs, so they are read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_STRICT_CELL = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_LENIENT_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_ENDS_IN_QUOTES = rf'\A(?:{_LENIENT_CELL}[^,]*+,)*+"{_QUOTED_TEXT}\z'
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_cells(record: Column, bare_quotes: bool = False) -> Column:
    """Split a record into unquoted cell values, or return null if its quoting is malformed.

    Args:
        bare_quotes: whether a quote inside an unquoted cell, as in ``24" wide``, is plain text.
    """
    pattern = _LENIENT_CELL if bare_quotes else _STRICT_CELL
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({pattern}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{pattern}(?:,{pattern})*+\z"), transform(raw_cells, _unquote)
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted cell. Only a cell's leading quote opens one."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def strip_byte_order_mark(first_line: Column) -> Column:
    """Remove the leading byte order mark (BOM), if any, from a file's first line."""
    return regexp_replace(first_line, _BYTE_ORDER_MARK, "")


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_cell(cell: Column, null_tokens: tuple[str, ...] = ()) -> Column:
    """Return the cell's text, or null if it is empty or one of ``null_tokens``."""
    return when(~cell.isin("", *null_tokens), cell)


def normalise_name(name: Column) -> Column:
    """Trim and lowercase a header name, replacing each space or hyphen with ``_``."""
    return translate(
        lower(regexp_replace(name, _SURROUNDING_WHITESPACE, "")), " -", "__"
    )


def header_names(header: Column, bare_quotes: bool = False) -> Column:
    """Return a header's normalised names, or an empty array if it is empty or badly quoted."""
    text = strip_byte_order_mark(header)
    names = transform(split_cells(text, bare_quotes), normalise_name)
    return coalesce(when(text != "", names), array().cast("array<string>"))
