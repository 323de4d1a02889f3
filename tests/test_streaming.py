"""Tests for the streaming jobs, using manually staged input and simulated mid-batch failures."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from headroom import read_table
from headroom.sources.buckets import bucket_count
from headroom.sources.layouts import STATEMENT_KINDS
from headroom.sources.stored import FileFormat, StoredTable
from headroom.streaming.balances import start_loan_balances, stream_loan_balances
from headroom.streaming.batches import MicroBatch, start_job
from headroom.streaming.breaches import start_breach_alerts
from headroom.streaming.deliveries import start_delivery_sessions
from headroom.streaming.files import stream_statement_files
from headroom.streaming.limits import start_limit_summary
from headroom.streaming.overdue import start_overdue_matching
from headroom.streaming.replay import replay
from tests.awkward import make_edge_case_tables
from tests.builders import (
    APR,
    CARD,
    FEB,
    JAN,
    PARENT,
    STANDALONE,
    after,
    balance,
    limit,
    loan,
    statement_schema,
)
from tests.comparing import (
    assert_every_line_is_stored_once,
    assert_same_rows,
    expected_rows,
    collect_sorted,
)
from tests.stopping import stopped_before_commit


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to Parquet by statement kind and returns the streams for all kinds."""
    file_ids = count()
    streams = {}
    for kind in STATEMENT_KINDS:
        (tmp_path / kind).mkdir()
        streams[kind] = spark.readStream.schema(
            from_arrow_schema(statement_schema(kind))
        ).parquet(str(tmp_path / kind))

    def write_input_files(**rows_by_kind):
        for kind, rows in rows_by_kind.items():
            table = pa.Table.from_pylist(rows, statement_schema(kind))
            pq.write_table(table, tmp_path / kind / f"{next(file_ids)}.parquet")
        return streams

    return write_input_files


def test_lines_are_ingested_exactly_once_after_restart(spark, awkward_book, output):
    with stopped_before_commit("quarantine", version=2):
        stream_statement_files(spark, awkward_book, output=output)
    receipts_df = stream_statement_files(spark, awkward_book, output=output)
    assert_same_rows(receipts_df, expected_rows(awkward_book, "stream_statement_files"))
    assert_every_line_is_stored_once(spark, awkward_book, output)


def test_new_limits_supersede_earlier_limits(spark, deliver, output):
    def ingest_and_collect_limits(*rows):
        start_limit_summary(
            deliver(limit=list(rows))["limit"], output
        ).awaitTermination()
        return collect_sorted(
            read_table(spark, f"{output}/limit_summary"), "liability_number", "total_hm"
        )

    initial_limits = [limit(1, CARD, 5), limit(2, CARD, 6), limit(None, STANDALONE, 70)]
    assert ingest_and_collect_limits(*initial_limits) == [
        ("1", 5),
        ("2", 6),
        (None, 70),
    ]
    with stopped_before_commit("limit_summary", version=2):
        ingest_and_collect_limits(
            limit(1, PARENT, 100), limit(None, STANDALONE, 60, serial="02")
        )
    assert ingest_and_collect_limits(*initial_limits[::2]) == [
        ("1", 100),
        ("2", 6),
        (None, 60),
    ]


def test_loans_are_deduplicated_across_batches_and_restarts(spark, deliver, output):
    def ingest_and_collect_balances(*rows):
        start_loan_balances(deliver(loan=list(rows))["loan"], output).awaitTermination()
        return collect_sorted(
            read_table(spark, f"{output}/loan_balances"),
            "customer",
            "loan_count",
            "duno",
        )

    assert ingest_and_collect_balances(loan(1, "200"), loan(2, "n/a")) == [
        ("1", 1, 200),
        ("2", 1, None),
    ]
    with stopped_before_commit("loan_balances", version=2):
        ingest_and_collect_balances(loan("001", "200.0"), loan(1, 50), loan(2, 7))
    assert ingest_and_collect_balances(
        loan(1, 50, received_at=after(APR, days=99))
    ) == [("1", 2, 250), ("2", 2, None)]


def test_loans_arriving_200_days_late_are_counted_and_deduplicated(
    spark, deliver, output
):
    late_arrival = {"received_at": after(JAN, days=200)}
    july = date(2026, 7, 31)
    for rows in (
        [loan(1, 200)] * 1000,
        [loan(1, 90, day=july)],
        [loan(1, 5, **late_arrival), loan(1, 200, **late_arrival)],
    ):
        start_loan_balances(deliver(loan=rows)["loan"], output).awaitTermination()
    assert collect_sorted(
        read_table(spark, f"{output}/loan_balances"), "loan_count", "duno"
    ) == [(1, 90), (2, 205)]


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (
            lambda streams, output: start_loan_balances(streams["loan"], output),
            "distinct_loans loan_balances",
        ),
        (
            lambda streams, output: start_limit_summary(streams["limit"], output),
            "limit_lines limit_summary",
        ),
        (start_breach_alerts, "distinct_loans limit_lines subtotals open_alerts"),
    ],
    ids=["balances", "summary", "alerts"],
)
def test_single_customer_update_rewrites_one_bucket_of_one_extract(
    spark, deliver, output, start, tables
):
    def ingest_and_list_folders(customers, days, serial):
        limits = [
            limit(customer, PARENT, 1, serial=f"0{serial}", day=day)
            for customer in customers
            for day in days
        ]
        loans = [
            loan(customer, 10 + serial, day=day)
            for customer in customers
            for day in days
        ]
        start(deliver(limit=limits, loan=loans), output).awaitTermination()
        return [
            set(StoredTable(spark, f"{output}/{name}").folders())
            for name in tables.split()
        ]

    bucket_count(spark, output, 4)
    for old, new in zip(
        ingest_and_list_folders(range(1, 60), (JAN, FEB), 1),
        ingest_and_list_folders([7], [JAN], 2),
        strict=True,
    ):
        assert (len(old), len(new - old), len(old - new)) == (8, 1, 1)


def test_files_read_per_batch_stay_constant(spark, deliver, output, monkeypatch):
    original_read, file_counts = FileFormat.read, []

    def read_and_count_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        file_counts[-1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(FileFormat, "read", read_and_count_files)
    for amount in range(20):
        file_counts.append(0)
        start_loan_balances(
            deliver(loan=[loan(1, amount)])["loan"], output, buckets=1
        ).awaitTermination()
    assert file_counts[1:] == [3] * 19
    assert collect_sorted(
        read_table(spark, f"{output}/loan_balances"), "loan_count", "duno"
    ) == [(20, 190)]


def test_alerts_are_raised_changed_and_cleared_exactly_once(spark, deliver, output):
    def ingest_and_collect_open_alerts(**rows_by_kind):
        start_breach_alerts(deliver(**rows_by_kind), output).awaitTermination()
        return collect_sorted(
            read_table(spark, f"{output}/open_alerts"), "customer", "excess"
        )

    loans = [loan(customer, 150) for customer in (1, 2, 3, 4)]
    limits = [limit(customer, PARENT, 100) for customer in (1, 2, 3)]
    assert ingest_and_collect_open_alerts(loan=loans, limit=limits) == [
        ("1", 50),
        ("2", 50),
        ("3", 50),
    ]
    with stopped_before_commit("open_alerts", version=2):
        ingest_and_collect_open_alerts(
            loan=[*loans, loan(2, 10), loan(3, "n/a")],
            limit=[limit(1, PARENT, 150, serial="02"), limit(4, PARENT, 20)],
        )
    assert ingest_and_collect_open_alerts() == [("2", 60), ("4", 130)]
    alert_log = collect_sorted(
        read_table(spark, f"{output}/alert_log"), "batch", "customer", "event"
    )
    assert [event for _, _, event in alert_log] == ["raised"] * 3 + [
        "cleared",
        "changed",
        "cleared",
        "raised",
    ]


def test_alert_batch_caches_loans_once_and_never_calls_count(
    spark, deliver, output, monkeypatch
):
    original_cached = MicroBatch.cached
    cached_schemas = []
    count_calls = []
    monkeypatch.setattr(
        MicroBatch,
        "cached",
        lambda batch, df: cached_schemas.append(df.schema)
        or original_cached(batch, df),
    )
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df) or 1
    )
    start_breach_alerts(
        deliver(loan=[loan(1, 150)], limit=[limit(1, PARENT, 100)]), output
    ).awaitTermination()
    assert collect_sorted(
        read_table(spark, f"{output}/open_alerts"), "customer", "excess"
    ) == [("1", 50)]
    assert (
        sum("ld_id" in schema.simpleString() for schema in cached_schemas),
        len(count_calls),
    ) == (1, 0)


def test_scan_for_new_loans_skips_most_existing_rows(spark, settings, deliver, output):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for amounts in (range(45_000), range(45_000, 45_100)):
        loan_stream = deliver(loan=[loan(1, amount) for amount in amounts])["loan"]
        start_loan_balances(loan_stream, output, buckets=1).awaitTermination()
    new_loans_df = read_table(spark, f"{output}/distinct_loans").where("batch = 1")
    assert len(new_loans_df.collect()) == 100
    scan = new_loans_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 22_000


def test_alerts_skip_empty_batch_and_deduplicate_edge_case_loans(
    spark, deliver, output
):
    start_breach_alerts(deliver(limit=[limit(1, PARENT, 0)]), output).awaitTermination()
    assert not StoredTable(spark, f"{output}/alert_log").exists()

    null_fields = {"contract": None, "branch": None, "txn_date": None}
    loans = [
        loan(1, 150, **null_fields),
        loan("01", "150.0", **null_fields),
        loan(1, 9, reference=None),
        loan(None, 7),
    ]
    loans += [loan(2, None), loan(2, 500)]
    limits = [limit(customer, PARENT, 100) for customer in (1, 2, None)]
    max_amount_lcs = [balance("lc", 3, "9" * 20, currency="USD")]
    for _ in range(2):
        start_breach_alerts(
            deliver(loan=loans, limit=limits, lc=max_amount_lcs), output
        ).awaitTermination()
    assert collect_sorted(
        read_table(spark, f"{output}/alert_log"), "customer", "event", "excess"
    ) == [("1", "raised", 50)]
    distinct_loans_df = read_table(spark, f"{output}/distinct_loans")
    assert (distinct_loans_df.count(), dict(distinct_loans_df.dtypes)["amount"]) == (
        5,
        "decimal(24,4)",
    )


def test_batch_merges_limits_and_balances_concurrently(
    spark, deliver, output, monkeypatch
):
    original_rewrite = MicroBatch.rewrite
    barrier = Barrier(2, timeout=120)

    def rewrite_with_barrier(batch, table_name, *args):
        if table_name in ("limit_lines", "distinct_loans"):
            barrier.wait()
        original_rewrite(batch, table_name, *args)

    monkeypatch.setattr(MicroBatch, "rewrite", rewrite_with_barrier)
    start_breach_alerts(
        deliver(loan=[loan(1, 150)], limit=[limit(1, PARENT, 100)]), output
    ).awaitTermination()
    assert collect_sorted(
        read_table(spark, f"{output}/open_alerts"), "customer", "excess"
    ) == [("1", 50)]


def test_single_file_delivery_has_multiple_row_groups_for_parallel_reads(spark, output):
    def start_noop_job(streams):
        return start_job(streams["rows"], output, lambda batch: None, every=None)

    df = spark.range(120_000, numPartitions=1)
    replay(spark, {"rows": df}, df.id, output, start_noop_job, deliveries=1)
    (metadata,) = map(pq.read_metadata, Path(output).rglob("*.parquet"))
    assert (metadata.num_rows, metadata.num_row_groups) == (120_000, 3)


def test_sessions_span_batches_and_include_out_of_order_rows(spark, deliver, output):
    def ingest_and_collect_sessions(*minute_offsets):
        rows = [
            loan(1, 1, received_at=after(JAN, minutes=offset))
            for offset in minute_offsets
        ]
        start_delivery_sessions(deliver(loan=rows)["loan"], output).awaitTermination()
        return collect_sorted(
            read_table(spark, f"{output}/sessions"),
            "started_at",
            "row_count",
            "is_late",
        )

    ingest_and_collect_sessions(0, 10)
    with stopped_before_commit("sessions", version=2):
        ingest_and_collect_sessions(40, 71, 5000)
    last_session = (after(JAN, minutes=5000), 1, True)
    assert ingest_and_collect_sessions() == [
        (after(JAN), 3, False),
        (after(JAN, minutes=71), 1, False),
        last_session,
    ]
    assert ingest_and_collect_sessions(50, 4880) == [
        (after(JAN), 5, False),
        (after(JAN, minutes=4880), 1, True),
        last_session,
    ]


def test_overdue_matching_is_independent_of_order_restarts_and_partition_count(
    spark, settings, book, deliver, output
):
    tables = {
        kind: make_edge_case_tables(seed=3)[kind] for kind in ("overdue", "overdraft")
    }

    def run_batch(batch_index):
        streams = deliver(
            **{kind: rows[batch_index::3] for kind, rows in tables.items()}
        )
        start_overdue_matching(
            streams["overdue"], streams["overdraft"], output
        ).awaitTermination()

    run_batch(0)
    with stopped_before_commit("work_list", version=2):
        run_batch(1)
    settings({"spark.sql.shuffle.partitions": "3"})
    run_batch(2)
    assert_same_rows(
        read_table(spark, f"{output}/work_list"),
        expected_rows(book(**tables), "stream_overdue_matches"),
    )


def test_match_window_is_exactly_48_hours_across_dst_transitions(
    spark, settings, deliver, output
):
    settings({"spark.sql.session.timeZone": "Europe/Paris"})
    spring = after(date(2026, 3, 28))
    autumn = after(date(2026, 10, 24))
    overdue_rows = [
        balance("overdue", 1, 5, received_at=spring),
        balance("overdue", 2, 5, received_at=autumn),
    ]
    overdraft_rows = [
        balance("overdraft", 1, -7, received_at=spring + timedelta(hours=48)),
        balance(
            "overdraft", 2, -7, received_at=autumn + timedelta(hours=48, microseconds=1)
        ),
    ]
    overdue_rows.append(
        balance("overdue", 3, 5, received_at=autumn + timedelta(days=9))
    )
    overdraft_rows.append(
        balance("overdraft", 4, -7, received_at=autumn + timedelta(days=9))
    )
    streams = deliver(overdue=overdue_rows, overdraft=overdraft_rows)
    start_overdue_matching(
        streams["overdue"], streams["overdraft"], output
    ).awaitTermination()
    work_list = collect_sorted(
        read_table(spark, f"{output}/work_list"), "customer", "overdrawn"
    )
    assert work_list == [("1", 7), ("2", None), ("3", None)]


def test_replay_preserves_spark_session_config(spark, book):
    original_conf = spark.conf.getAll
    stream_loan_balances(spark, book(loan=[loan(1, 5)]), deliveries=1)
    assert spark.conf.getAll == original_conf


def test_replay_raises_when_resumed_with_different_input(spark, book, output):
    stream_loan_balances(spark, book(loan=[loan(1, 5)]), output=output, deliveries=1)
    with pytest.raises(ValueError, match="another output folder"):
        stream_loan_balances(
            spark, book(loan=[loan(1, 5), loan(2, 6)]), output=output, deliveries=1
        )
