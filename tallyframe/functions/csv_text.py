"""Column expressions for parsing fields and numbers from raw CSV records.

Spark's CSV reader maps fields by position to a single schema and pads or truncates rows to fit. Feed headers vary
between files and rows with the wrong field count must be reported, so lines are split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

# Matches a quoted field up to its closing quote. Possessive quantifiers avoid a stack overflow on long fields.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
# Matches one field and its leading comma.
_FIELD_PATTERN = rf',({_OPEN_FIELD_PATTERN}"(?=,|\z)|[^,]*+)'
_OPEN_LINE_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)
_INTEGER_PATTERN = r"\A-?\d+(\.0)?\z"
_FLOAT_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"


def strip_bom(line: Column) -> Column:
    """Remove the byte order mark (BOM), if any, from a file's first line."""
    return regexp_replace(line, r"\A\uFEFF", "")


def ends_in_quotes(line: Column, began_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field. A field is quoted only if its first character is a quote."""
    text = concat(lit('"'), line) if began_in_quotes else line
    return when(line.contains('"'), text.rlike(_OPEN_LINE_PATTERN)).otherwise(
        began_in_quotes
    )


def strip_line_ending(record: Column) -> Column:
    """Remove the trailing LF, CRLF or CR from a record."""
    return rtrim(record, lit("\r\n"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings, preserving whitespace."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def whole_number(field: Column) -> Column:
    """Parse a field such as `12`, `-3` or `1001.0` as a bigint; null for other text, such as `37.5` or `1,204`."""
    return when(
        field.rlike(_INTEGER_PATTERN), substring_index(field, ".", 1).try_cast("bigint")
    )


def real_number(field: Column) -> Column:
    """Parse a field in decimal or scientific notation as a double; null for other text, such as `NaN`."""
    return when(field.rlike(_FLOAT_PATTERN), field.try_cast("double"))
