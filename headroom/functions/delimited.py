"""Parse delimited lines, taking the separator as a column because it varies between files.

Spark's `from_csv` requires a constant separator and tolerates malformed quoting, which must be detected here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring,
    when,
)

MISSING_VALUE = "NA"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines. `%1$s` is the separator placeholder.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^"%1$s]*+)'
_WHOLE_LINE = rf"^{_FIELD}(?:%1$s{_FIELD})*+\z"
_NEXT_FIELD = rf"({_FIELD})%1$s"
# In lenient parsing, only a quote at the start of a field opens a quoted section.
_QUOTED_PART = r'"(?<![^%1$s]")(?:[^"]++|"")*+"'
_OPENING_QUOTE = r'"(?<![^%1$s]")'


def build_line_patterns(separator: Column) -> Column:
    """Build the patterns `split_fields` needs for a single-character separator. Compute this once per file."""
    escaped = regexp_replace(separator, "[^A-Za-z0-9]", r"\\$0")
    return struct(
        separator.alias("separator"),
        escaped.alias("escaped"),
        format_string(_WHOLE_LINE, escaped).alias("whole_line"),
        format_string(_NEXT_FIELD, escaped).alias("next_field"),
    )


def split_fields(line: Column, patterns: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, patterns["escaped"])).when(
        rlike(line, patterns["whole_line"]),
        regexp_extract_all(
            concat(line, patterns["separator"]), patterns["next_field"], 1
        ),
    )


def is_well_quoted(line: Column, separator: str) -> Column:
    """Check whether every field in a line is either fully quoted or contains no quotes."""
    return ~line.contains('"') | line.rlike(_format_pattern(_WHOLE_LINE, separator))


def has_closed_quotes(line: Column, separator: str) -> Column:
    """Check whether every field that starts with a quote has a closing quote."""
    return ~line.contains('"') | ~_mask_quoted_parts(line, separator).rlike(
        _format_pattern(_OPENING_QUOTE, separator)
    )


def count_separators(line: Column, separator: str) -> Column:
    """Count the separators outside quotes in a line."""
    return regexp_count(
        _mask_quoted_parts(line, separator), lit(_format_pattern("%1$s", separator))
    )


def _mask_quoted_parts(line: Column, separator: str) -> Column:
    """Replace each quoted section with a line feed, which is neither a quote nor a separator."""
    masked = regexp_replace(line, _format_pattern(_QUOTED_PART, separator), "\n")
    return when(line.contains('"'), masked).otherwise(line)


def _format_pattern(pattern: str, separator: str) -> str:
    return pattern.replace("%1$s", rf"\x{{{ord(separator):x}}}")


def unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column | str) -> Column:
    """Convert `NA` to null, and an empty or absent field to an empty string.

    The distinction matters: a null flag invalidates a customer's standalone limits, but an empty one does not.
    """
    return nullif(coalesce(field, lit("")), lit(MISSING_VALUE))
