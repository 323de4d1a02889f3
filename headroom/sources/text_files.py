"""Read statements from delimited text files with a header row."""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract,
    struct,
    substr,
    trim,
    try_to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from headroom.functions.delimited import (
    has_closed_quotes,
    parse_field,
    is_well_quoted,
    count_separators,
)
from headroom.sources.feed import BYTE_ORDER_MARK, file_layouts
from headroom.sources.layouts import LAYOUTS, MissingColumnsError

_CHUNK_STATS_SCHEMA = (
    "file string, split long, number long, line string, stretch long, ends_quoted boolean, continues boolean, "
    "is_odd boolean, separators long, is_sound boolean, records long"
)


class QuotingError(ValueError):
    """A file has an unclosed or misplaced quote that would cause records to be lost or merged."""


class SurplusFieldsWarning(UserWarning):
    """Some records have more fields than their header, so values may have shifted into the wrong columns."""


def read_statement(
    spark: SparkSession,
    path: str | Sequence[str],
    kind: str,
    delimiter: str,
    extract_date: date | None,
    *,
    multi_line: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read a statement from a file, a folder, a glob pattern or a list of these.

    Columns are matched by header name, so files may order them differently and include extra ones. Extra
    columns listed in `keep` are also returned, as null if a file lacks them. If `extract_date` is None,
    each file must be under a partition folder such as extract_date=2026-04-30.

    Fields may be double-quoted, `NA` is null and an empty field is an empty string. Short lines are padded
    and blank lines skipped. Set `multi_line` if quoted fields contain line breaks. This prevents Spark from
    splitting files, and makes a quote inside an unquoted field an error rather than a literal character.

    All files are validated eagerly, in a fixed number of Spark jobs regardless of the file count. A
    missing column raises `MissingColumnsError` and an unclosed quote raises `QuotingError`. Extra fields
    are ignored with a `SurplusFieldsWarning`. Each message identifies an affected file.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"the delimiter must be one character and no quote or line break: {delimiter!r}"
        )
    lines = _lines(spark, path)
    summaries = _file_summaries(
        _summarize_records(lines, delimiter, multi_line)
    ).collect()
    if not (
        files_by_header := _files_by_header(
            lines, summaries if multi_line else _read_headers(lines).collect()
        )
    ):
        raise FileNotFoundError(f"no file of the {kind} statement in {path}")
    headers = spark.range(1).select(
        explode(lit(list(files_by_header))).alias("header_line"),
        lit(kind).alias("statement_kind"),
        lit(delimiter).alias("field_sep"),
    )
    dfs = []
    for layout in file_layouts(headers).collect():
        layout_files = files_by_header[layout.header_line]
        if layout.missing_columns:
            raise MissingColumnsError(
                f"the {kind} statement in {unquote(layout_files[0])}",
                layout.missing_columns,
            )
        dfs.append(
            _read_files(spark, layout_files, layout, extract_date, multi_line, keep)
        )
    _check_records(summaries, multi_line)
    return reduce(DataFrame.unionByName, dfs)


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read all non-blank lines. Sorting by `split` and `number` gives the line order within each `file`."""
    text = col("value")
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2)))
        .otherwise(text)
        .alias("line"),
    )
    return lines.where(trim("line") != "")


def _read_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each `file` as `header`, using a single query for all files."""
    # Spark uses sort-based aggregation for strings, so prefilter the lines by hash to keep the sort small.
    hashed_lines = lines.where("split = 0").withColumn("hash", xxhash64("line"))
    header_hashes = (
        hashed_lines.groupBy("file")
        .agg(min_by("hash", "number").alias("hash"))
        .select("hash")
    )
    candidates = hashed_lines.join(broadcast(header_hashes), "hash", "left_semi")
    return candidates.groupBy("file").agg(min_by("line", "number").alias("header"))


def _files_by_header(lines: DataFrame, headers: Iterable[Row]) -> dict[str, list[str]]:
    """Group the input files of `lines` by header. Files without a header are keyed by the empty string."""
    header_by_file = {urlsplit(row.file): row.header for row in headers if row.header}
    grouped = defaultdict(list)
    for file in sorted(lines.inputFiles()):
        grouped[header_by_file.get(urlsplit(file), "")].append(file)
    return grouped


def _summarize_records(lines: DataFrame, delimiter: str, multi_line: bool) -> DataFrame:
    """Summarize groups of similar records: record count, first position, separator count and quoting validity.

    `header` is populated only in `multi_line` mode, the only mode that processes lines in order.
    """
    line = col("line")
    if not multi_line:
        checks = {
            "separators": count_separators(line, delimiter),
            "is_sound": has_closed_quotes(line, delimiter),
        }
        return lines.withColumns(
            {**checks, "records": lit(1), "header": lit(None).cast("string")}
        )

    has_odd_quotes = col("is_odd")
    has_quote = line.contains('"')
    has_delimiter = line.contains(delimiter)
    may_be_header = col("split") == 0
    # A line with no quote or delimiter cannot cause invalid quoting or extra fields, whatever its position.
    lines = lines.where(may_be_header | has_quote | has_delimiter)

    def analyze_line(starts_quoted: bool) -> Column:
        balanced_line = concat(
            lit('"' * starts_quoted),
            line,
            when(has_odd_quotes != starts_quoted, '"').otherwise(""),
        )
        separator_count = when(
            has_delimiter, count_separators(balanced_line, delimiter)
        ).otherwise(0)
        is_valid = is_well_quoted(balanced_line, delimiter)
        if starts_quoted:
            separator_count = when(has_quote, separator_count).otherwise(0)
            is_valid = ~has_quote | is_valid
        return struct(separator_count.alias("separators"), is_valid.alias("is_sound"))

    # Analyze lines map-side for both initial quote states. Cumulative quote parity across chunks picks the right one.
    line_stats = lines.withColumn(
        "is_odd", has_quote & (regexp_count(line, lit('"')) % 2 == 1)
    ).select(
        "file",
        "split",
        "number",
        when(may_be_header, line).alias("line"),
        has_odd_quotes,
        analyze_line(False).alias("plain"),
        analyze_line(True).alias("quoted"),
    )
    file_window = Window.partitionBy("file")
    ends_quoted = col("ends_quoted")
    is_continuation = col("continues")
    has_open_quote = (
        count_if(has_odd_quotes & ends_quoted).over(
            file_window.orderBy("split", "stretch")
        )
        % 2
        == 1
    )
    line_window = file_window.orderBy("split", "number")
    return (
        _summarize_chunks(line_stats)
        .withColumn("is_right", ends_quoted == has_open_quote)
        .where("is_right")
        .withColumns(
            {
                "header": first("line").over(line_window),
                "record": count_if(~is_continuation).over(line_window),
            }
        )
        .groupBy("file", "header", "record")
        .agg(
            F.min("split").alias("split"),
            F.min(when(~is_continuation, col("number"))).alias("number"),
            F.sum("separators").alias("separators"),
            (bool_and("is_sound") & (count_if(has_odd_quotes) % 2 == 0)).alias(
                "is_sound"
            ),
            F.max("records").alias("records"),
        )
    )


def _summarize_chunks(line_stats: DataFrame) -> DataFrame:
    """Pre-aggregate each chunk (`stretch`) of a file's consecutive lines into a few rows, without a shuffle.

    Each chunk is summarized twice, once per value of `ends_quoted`. Its first and last records may span
    adjacent chunks, so each gets its own row. The rest are counted by separator count and validity.
    """

    # These functions are nested so that they are pickled by value and executors do not need this package installed.
    def summarize_chunk(chunk: pa.RecordBatch, starts_quoted: bool) -> pa.RecordBatch:
        has_odd_quotes = np.asarray(chunk["is_odd"])
        ends_quoted = np.logical_xor.accumulate(has_odd_quotes) ^ starts_quoted
        is_continuation = ends_quoted ^ has_odd_quotes
        record_starts = np.flatnonzero(np.append(True, ~is_continuation[1:]))

        def get_line_stat(field: str) -> np.ndarray:
            return np.where(
                is_continuation,
                chunk["quoted"].field(field),
                chunk["plain"].field(field),
            )

        separator_counts = np.add.reduceat(
            get_line_stat("separators"), record_starts, dtype=np.int64
        )
        is_valid = np.logical_and.reduceat(get_line_stat("is_sound"), record_starts)
        group_keys = 2 * separator_counts + is_valid
        group_keys[0], group_keys[-1] = -1, -2
        _, first_indices, counts = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        return pa.record_batch(
            {
                **{
                    name: chunk[name].take(record_starts[first_indices])
                    for name in ("file", "split", "number", "line")
                },
                "stretch": np.full(
                    len(first_indices), chunk["number"][0].as_py(), np.int64
                ),
                "ends_quoted": np.full(len(first_indices), ends_quoted[-1]),
                "continues": is_continuation[record_starts[first_indices]],
                "is_odd": np.logical_xor.reduceat(has_odd_quotes, record_starts)[
                    first_indices
                ],
                "separators": separator_counts[first_indices],
                "is_sound": is_valid[first_indices],
                "records": counts,
            }
        )

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "split")
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                yield from (
                    summarize_chunk(batch[start:end], starts_quoted)
                    for starts_quoted in (False, True)
                )

    return line_stats.mapInArrow(summarize_batches, _CHUNK_STATS_SCHEMA)


def _file_summaries(record_stats: DataFrame) -> DataFrame:
    """Return one row per `file` that has a first record, with `header` (if known), `is_sound` and `wide_records`."""
    width_stats = record_stats.groupBy("file", "header", "separators").agg(
        F.sum("records").alias("records"),
        bool_and("is_sound").alias("is_sound"),
        F.min(when(col("split") == 0, col("number"))).alias("first"),
    )
    file_window = Window.partitionBy("file")
    extra_fields = col("surplus")
    file_aggregates = {
        "is_sound": bool_and("is_sound").over(file_window),
        "wide_records": F.sum(when(extra_fields > 0, col("records"))).over(file_window),
    }
    return (
        width_stats.withColumn(
            "surplus",
            col("separators") - min_by("separators", "first").over(file_window),
        )
        .withColumns(file_aggregates)
        .where(extra_fields == 0)
        .select("file", "header", *file_aggregates)
    )


def _check_records(summaries: Sequence[Row], multi_line: bool) -> None:
    if invalid_files := [summary.file for summary in summaries if not summary.is_sound]:
        detail = (
            "or stands inside a field"
            if multi_line
            else "on its line; set multi_line if fields span lines"
        )
        raise QuotingError(
            f"a quote in {unquote(min(invalid_files))} is never closed {detail}"
        )
    if counts_by_file := {
        summary.file: summary.wide_records
        for summary in summaries
        if summary.wide_records
    }:
        record_count = sum(counts_by_file.values())
        example_file = min(counts_by_file)
        message = f"{record_count} records have more fields than their header, among them some in {unquote(example_file)}"
        warnings.warn(message, SurplusFieldsWarning, stacklevel=3)


def _read_files(
    spark: SparkSession,
    files: list[str],
    layout: Row,
    extract_date: date | None,
    multi_line: bool,
    keep: Sequence[str],
) -> DataFrame:
    # The schema is applied by position. Extra columns are numbered because their names may be empty or duplicated.
    positional_names = [f"field_{index}" for index in range(len(layout.written_names))]
    schema_names = [
        name if index in layout.places else positional_names[index]
        for index, name in enumerate(layout.written_names)
    ]
    raw_df = spark.read.csv(
        list(map(_escape_glob_path, files)),
        schema=StructType([StructField(name, StringType()) for name in schema_names]),
        sep=layout.field_sep.replace("\\", "\\\\"),
        header=True,
        escape='"',
        multiLine=multi_line,
    )
    dated_df = raw_df.select(
        "*", lit(extract_date) if extract_date else _extract_date_from_path()
    ).toDF(*positional_names, "extract_date")
    headers = [name.lower() for name in layout.column_names]
    positions = dict(
        zip(LAYOUTS[layout.statement_kind].required, layout.places, strict=True)
    )
    positions |= {
        name: headers.index(name) if name in headers else None for name in keep
    }
    columns = (
        (
            lit(None).cast("string")
            if index is None
            else parse_field(positional_names[index])
        )
        for index in positions.values()
    )
    return dated_df.select(*columns, "extract_date").toDF(*positions, "extract_date")


def _extract_date_from_path() -> Column:
    file_path = col("_metadata.file_path")
    parsed_date = try_to_date(
        regexp_extract(file_path, r".*/extract_date=([0-9-]{10})/", 1)
    )
    return coalesce(
        parsed_date,
        raise_error(concat(file_path, lit(" lies in no folder named for its extract"))),
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(uri))
