"""Parse raw statement files delivered by offices, each with its own delimiter and column order.

`files_df` has one row per file: file_id, file_name, statement_kind, extract_date, field_sep, header_line.
`lines_df` has one row per line after the header: line_id, file_id, raw_line.

Lines are never grouped by file. Each is joined to its file's layout and parsed independently, so even
a very large file is processed in parallel across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from headroom.functions.delimited import (
    parse_field,
    build_line_patterns,
    split_fields,
    unquote,
)
from headroom.functions.text import normalize_headers
from headroom.sources.layouts import LAYOUTS, STATEMENT_KINDS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LOADABLE_STATUSES = ("ok", "short")
QUARANTINE = "quarantine"


def _required_headers(kind: Column) -> Column:
    """Return the required headers for `kind`, or null if it is unknown. Limit file headers are uppercase."""
    map_entries = []
    for kind_name, layout in LAYOUTS.items():
        headers = [
            header.upper() if kind_name == "limit" else header
            for header in layout.required
        ]
        map_entries += [lit(kind_name), lit(headers)]
    return try_element_at(create_map(*map_entries), kind)


def file_layouts(files_df: DataFrame) -> DataFrame:
    """Parse and validate each header, adding column_names, missing_columns, accepted and parsing metadata."""
    kind = col("statement_kind")
    header = nullif(regexp_replace("header_line", f"^{BYTE_ORDER_MARK}", ""), lit(""))
    raw_names = coalesce(
        transform(split_fields(header, col("patterns")), unquote), array()
    )
    column_names = when(kind == "limit", col("written_names")).otherwise(
        normalize_headers(col("written_names"))
    )
    return (
        files_df.withColumns(
            {
                "patterns": build_line_patterns(col("field_sep")),
                "required": _required_headers(kind),
            }
        )
        .withColumn("written_names", raw_names)
        .withColumn("column_names", column_names)
        .withColumns(
            {
                "missing_columns": coalesce(
                    array_except("required", "column_names"), array()
                ),
                "places": transform(
                    "required", lambda name: array_position("column_names", name) - 1
                ),
            }
        )
        .withColumn("accepted", isnotnull("required") & (size("missing_columns") == 0))
        .drop("required")
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Assign a status to each non-empty line and extract the required `field_values` from loadable lines.

    The status is ok, short (padded with empty fields), malformed (invalid quoting or more fields than the
    header), refused_file or unknown_file. The `destination` is the line's statement kind, or quarantine.
    """
    file_metadata_df = layouts_df.select(
        "file_id",
        "statement_kind",
        "extract_date",
        "accepted",
        "patterns",
        col("places").cast("array<int>"),
        size("column_names").alias("width"),
    )
    is_accepted = col("accepted")
    fields = col("fields")
    num_columns = col("width")
    status = (
        when(isnull(is_accepted), "unknown_file")
        .when(~is_accepted, "refused_file")
        .when(array_size(fields) == num_columns, "ok")
        .when(array_size(fields) < num_columns, "short")
        .otherwise("malformed")
    )
    field_values = transform(
        "places", lambda index: parse_field(unquote(get(fields, index)))
    )
    return (
        lines_df.where(col("raw_line") != "")
        .join(file_metadata_df, "file_id", "left")
        .withColumn(
            "fields", when(is_accepted, split_fields(col("raw_line"), col("patterns")))
        )
        .select(
            "line_id",
            "file_id",
            "statement_kind",
            "extract_date",
            status.alias("status"),
            when(array_size(fields) <= num_columns, field_values).alias("field_values"),
            when(~status.isin(*LOADABLE_STATUSES), col("raw_line")).alias("raw_line"),
            when(status.isin(*LOADABLE_STATUSES), col("statement_kind"))
            .otherwise(QUARANTINE)
            .alias("destination"),
        )
    )


def statement_rows(parsed_df: DataFrame, kind: str) -> DataFrame:
    """Return the loadable lines of one statement kind, with field values expanded into named columns."""
    field_cols = [
        get("field_values", index).alias(name)
        for index, name in enumerate(LAYOUTS[kind].required)
    ]
    return parsed_df.where(col("destination") == kind).select(
        "line_id", "file_id", *field_cols, "extract_date"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return quarantined lines with their raw text and the rejection reason in `status`."""
    return parsed_df.where(col("destination") == QUARANTINE).drop(
        "field_values", "destination"
    )


def route_lines(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split parsed lines by target table: one per statement kind, plus the quarantine table."""
    statement_dfs = {
        f"{kind}_statement": statement_rows(parsed_df, kind) for kind in STATEMENT_KINDS
    }
    return {**statement_dfs, QUARANTINE: rejected_lines(parsed_df)}


def find_extract_errors(layouts_df: DataFrame) -> DataFrame:
    """Return errors that block reporting on an extract, with one row per rejected file or missing statement."""
    kind = col("statement_kind")
    is_known_kind = kind.isin(*STATEMENT_KINDS)
    missing_columns_message = concat(
        lit("missing columns: "), array_join("missing_columns", ", ")
    )
    rejected_files_df = layouts_df.where(~col("accepted")).select(
        "extract_date",
        "statement_kind",
        "file_id",
        when(is_known_kind, missing_columns_message)
        .otherwise("unknown statement kind")
        .alias("reason"),
    )
    missing_statements_df = (
        layouts_df.groupBy("extract_date")
        .agg(collect_set(when(is_known_kind, kind)).alias("delivered"))
        .select(
            "extract_date",
            explode(array_except(lit(list(STATEMENT_KINDS)), "delivered")).alias(
                "statement_kind"
            ),
            lit("no file").alias("reason"),
        )
    )
    return rejected_files_df.unionByName(
        missing_statements_df, allowMissingColumns=True
    )
