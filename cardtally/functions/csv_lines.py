"""Column expressions for parsing raw CSV lines in the dialect shared by the file readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, from_csv, lit, when

MALFORMED_LINE = "malformed_line"

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Disable column pruning so that a wrong field count is detected regardless of which columns are selected.
PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_LINE,
    "columnPruning": "false",
}

_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",][^,]*+|'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def parse_csv_line(line: Column, num_fields: int) -> Column:
    """Parse a line into a struct of c0, c1, ..., setting ``malformed_line`` unless it has ``num_fields`` fields."""
    # The parser would treat a trailing opening quote as literal text; closing it gives an empty field.
    ends_in_quote = line.endswith(',"') | (line == '"')
    quote_opens_field = line.rlike(rf'\A(?:(?:{_FIELD_PATTERN}),)*+"\z')
    repaired_line = when(
        ends_in_quote & quote_opens_field, concat(line, lit('"'))
    ).otherwise(line)
    field_names = [*(f"c{i}" for i in range(num_fields)), MALFORMED_LINE]
    return from_csv(
        repaired_line,
        ", ".join(f"{name} string" for name in field_names),
        {**CSV_DIALECT_OPTIONS, **PERMISSIVE_OPTIONS},
    )
