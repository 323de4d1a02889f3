"""Tests for reading delimited text files with headers. Inputs are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip

import pytest

from headroom import (
    MissingColumnsError,
    QuotingError,
    SurplusFieldsWarning,
    limit_summary_from_text,
    read_statement,
)
from headroom.sources.text_files import _lines, _summarize_records
from tests.builders import FEB, JAN
from tests.comparing import collect_sorted

pytestmark = pytest.mark.filterwarnings("error::headroom.SurplusFieldsWarning")

HEADER = "CIF_ID$OS_LC_AMOUNT$CONTRACT_CCY$CREDIT_LINE\n"


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(text, kind="lc", delimiter="$", **options):
        path = tmp_path / "statement [north] 100%.txt"
        path.write_bytes(text.encode())
        return collect_sorted(
            read_statement(spark, str(tmp_path), kind, delimiter, JAN, **options).drop(
                "extract_date"
            )
        )

    return write_and_read


def test_distinguishes_na_empty_string_and_literal_null(read):
    assert read(HEADER + 'NA$$null$""\n"NA"$ 1 $NA $x\n') == [
        (None, "", "null", ""),
        (None, " 1 ", "NA ", "x"),
    ]


def test_short_lines_are_padded_and_blank_lines_skipped(read):
    assert read("\n" + HEADER + "\n1$2\n\n#3\n") == [
        ("#3", "", "", ""),
        ("1", "2", "", ""),
    ]


@pytest.mark.parametrize("delimiter", ["$", "\t", "\\"])
def test_quoted_fields_can_contain_delimiters_and_escaped_quotes(read, delimiter):
    text = (HEADER + '"a$b"$"say ""hi"""$c$d\r\n').replace("$", delimiter)
    assert read(text, delimiter=delimiter) == [(f"a{delimiter}b", 'say "hi"', "c", "d")]


def test_multi_line_option_allows_quoted_newlines(read):
    assert read(HEADER + '1$2$"US\nD"$4\n', multi_line=True) == [
        ("1", "2", "US\nD", "4")
    ]


@pytest.mark.parametrize(
    ("body", "multi_line"),
    [
        ('1$2$"US\nD"$4\n', False),
        ('1$2$3$"a""\n', False),
        ('1$2$"US$4\n5$6$7$8\n', True),
        ('1$"2\n3$"4$5\n', True),
    ],
)
def test_unclosed_quote_raises_with_file_name(read, body, multi_line):
    with pytest.raises(
        QuotingError, match=r"statement \[north\] 100%.txt is never closed"
    ):
        read(HEADER + body, multi_line=multi_line)


def test_quote_in_unquoted_field_is_literal(read):
    assert read(HEADER + '1$5" disk$3$4\n') == [("1", '5" disk', "3", "4")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_warns_on_surplus_fields(read, multi_line):
    with pytest.warns(SurplusFieldsWarning, match="^2 records .*north"):
        rows = read(
            HEADER + '1$2$3$4$5\n"$"$"$"$3$4\n6$7$8$9$$\n', multi_line=multi_line
        )
    assert len(rows) == 3


def test_multi_line_records_are_aggregated_into_summaries(spark, tmp_path):
    (tmp_path / "lc.txt").write_text(HEADER + '"a\nb$\nc"$2$3$4\n' * 9000)
    summaries = _summarize_records(
        _lines(spark, str(tmp_path)), "$", multi_line=True
    ).collect()
    assert len(summaries) < 20
    assert sum(summary.records for summary in summaries) == 9001
    assert {(summary.separators, summary.is_sound) for summary in summaries} == {
        (3, True)
    }


def test_validates_records_spanning_partitions_and_arrow_batches(read, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    notes = ["$\nword\n" * (i % 13) for i in range(60)]
    body = "".join(
        f'1$"{note}"$3$4{"$5" * (i % 5 == 0)}\n' for i, note in enumerate(notes)
    )
    with pytest.warns(SurplusFieldsWarning, match="^12 records"):
        assert read(HEADER + body, multi_line=True) == sorted(
            ("1", note, "3", "4") for note in notes
        )
    with pytest.raises(QuotingError, match="never closed"):
        read(HEADER + body + '1$2$3$"4\n' + "5$6\n" * 300, multi_line=True)


def test_multi_line_headers_and_quotes_are_validated_in_one_pass(spark, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    file_size = (tmp_path / "lc.txt").write_text(HEADER + '"a\nb\nc"$2$3$4\n' * 50_000)
    bytes_before = get_bytes_read()
    read_statement(spark, str(tmp_path), "lc", "$", JAN, multi_line=True)
    assert file_size <= get_bytes_read() - bytes_before < 2 * file_size


def test_multi_line_read_uses_per_file_headers_and_preserves_irregular_records(
    read, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    reordered_header = '\N{ZERO WIDTH NO-BREAK SPACE}"Credit Line"$ContractCcy$OS.LC.AMOUNT$CifId$Ghi ch'.encode()
    (tmp_path / "south.txt.gz").write_bytes(
        gzip.compress(reordered_header + b'\xfa\nh$g$f$e$"\xfa\n-"\n')
    )
    (tmp_path / "west.txt").write_text(HEADER)
    rows = read("\n" + HEADER + 'word\nNA$$"a\nb\nc"$4\n' * 20, multi_line=True)
    assert (
        rows
        == [("e", "f", "g", "h")]
        + [("word", "", "", "")] * 20
        + [(None, "", "a\nb\nc", "4")] * 20
    )


@pytest.mark.parametrize(
    "text", ["", "\n \n", "title\n" + HEADER + "1$2$3$4\n", 'A$B\n"never closed\n']
)
def test_multi_line_file_without_leading_header_raises_missing_columns(
    read, tmp_path, text
):
    (tmp_path / "sound.txt").write_text(HEADER + "a$b$c$d\n")
    with pytest.raises(MissingColumnsError, match="north.*cif_id"):
        read(text, multi_line=True)


@pytest.mark.parametrize("multi_line", [False, True])
def test_empty_directory_raises_file_not_found(spark, tmp_path, multi_line):
    with pytest.raises(FileNotFoundError, match="no file of the lc statement"):
        read_statement(spark, str(tmp_path), "lc", "$", JAN, multi_line=multi_line)


def test_multi_line_note_does_not_drop_limit_records(spark, tmp_path):
    header = "NOTE$LIMIT_ID$LIABILITY_NUMBER$TXN_DATE$EXPIRY_DATE$DATE_TIME$REDUCING_LIMIT$INTERNAL_AMOUNT$AVAIL_AMT\n"
    template = (
        "{}$000000000{key}.0100000.01${key}$01/31/2026$20301231$20260101$N${key}000$0\n"
    )
    for day, note in ((JAN, "plain"), (FEB, '"one $\n\n""two"""')):
        (partition_dir := tmp_path / f"extract_date={day}").mkdir()
        (partition_dir / "limit.txt").write_text(
            header + template.format(note, key=2) + template.format("NA", key=1)
        )
    summary_df = limit_summary_from_text(
        spark, str(tmp_path), "$", None, multi_line=True, count_records=True
    )
    assert collect_sorted(
        summary_df, "extract_date", "total_hm", "limit_records", "note_breaks"
    ) == [
        (JAN, 1000, 1, 0),
        (JAN, 2000, 1, 0),
        (FEB, 1000, 1, 0),
        (FEB, 2000, 1, 2),
    ]


def test_spark_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_spark_jobs(num_files):
        (input_dir := tmp_path / str(num_files)).mkdir()
        for i in range(num_files):
            (input_dir / f"{i}.txt").write_text(HEADER + "a$b$c$d\n")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(input_dir))
        try:
            assert (
                read_statement(spark, str(input_dir), "lc", "$", JAN).count()
                == num_files
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(input_dir)))

    assert count_spark_jobs(30) <= count_spark_jobs(2) < 12


def test_column_order_is_resolved_per_file(read, tmp_path):
    reordered_text = '\N{ZERO WIDTH NO-BREAK SPACE}"Credit Line"$$ContractCcy$Ghi chú$OS.LC.AMOUNT$CifId$CIF_ID\nh$-$g$-$f$e$-\n'
    (tmp_path / "south.txt.gz").write_bytes(gzip.compress(reordered_text.encode()))
    assert read(HEADER + "a$b$c$d\n") == [("a", "b", "c", "d"), ("e", "f", "g", "h")]


def test_only_header_is_dropped_when_file_spans_partitions(read, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(f"{i:04}", "1", "USD", "1000.01") for i in range(1000)]
    assert read(HEADER + "".join("$".join(row) + "\n" for row in rows)) == rows


def test_missing_columns_error_includes_statement_and_column_names(read):
    with pytest.raises(
        MissingColumnsError,
        match="the lc statement .*north.* contract_ccy, credit_line$",
    ):
        read("CIF_ID$OS_LC_AMOUNT$CCY\n1$2$3\n")
    with pytest.raises(
        MissingColumnsError, match="the limit statement .*: LIABILITY_NUMBER, TXN_DATE"
    ):
        read("LIMIT_ID$liability_number\n", kind="limit")


def test_empty_file_raises_but_header_only_file_is_valid(read, tmp_path):
    assert read(HEADER) == []
    (tmp_path / "sound.txt").write_text(HEADER + "a$b$c$d\n")
    with pytest.raises(MissingColumnsError, match="north.*cif_id"):
        read("")
