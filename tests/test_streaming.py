"""Streams fed file by file: republished archives, restarts and replays."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsight.operators.ledger import claim_lines
from claimsight.plans.claims import quarterly_claims_by_insurer
from claimsight.plans.expenses import consolidate_expenses
from claimsight.plans.registry import latest_states
from claimsight.session import fresh_dir
from claimsight.sources.tables import read_table
from claimsight.streaming.ledger import (
    append_batch,
    current_partials,
    publish_totals,
    read_ledger_stream,
    stream_ledger_consolidation,
    stream_quarterly_claims_totals,
    totals_partial,
)
from claimsight.streaming.registry import read_release_stream, stream_registry_merge


def stage_in_order(df, order_col, folder, groups):
    """Write ``df`` as one Parquet file per group of ``order_col`` values, oldest first."""
    values = sorted(r[0] for r in df.select(order_col).distinct().collect())
    chunks = [values[i * len(values) // groups:(i + 1) * len(values) // groups] for i in range(groups)]
    for i, chunk in enumerate(chunks):
        df.filter(F.col(order_col).isin(chunk)).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        # The file source orders files by modification time.
        for f in os.listdir(f"{folder}/part{i:03d}"):
            os.utime(f"{folder}/part{i:03d}/{f}", (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def staged(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger_lines")
    folder = fresh_dir(spark, "t_stream_src")
    stage_in_order(ledger, "archive_modified", folder, 6)
    return ledger, folder


def test_consolidation_stream_equals_batch(spark, small_dir, staged):
    ledger, folder = staged
    insurers = read_table(spark, small_dir, "insurers")
    work = fresh_dir(spark, "t_stream_cons")
    stream = read_ledger_stream(spark, f"{folder}/*", files_per_batch=1)
    got = Counter(tuple(r) for r in stream_ledger_consolidation(spark, stream, insurers, work).collect())
    assert got == Counter(tuple(r) for r in consolidate_expenses(ledger, insurers).collect())
    again = read_ledger_stream(spark, f"{folder}/*", files_per_batch=1)
    rerun = Counter(tuple(r) for r in stream_ledger_consolidation(spark, again, insurers, work).collect())
    assert rerun == got


def test_totals_stream_resumes_after_stop(spark, staged):
    ledger, folder = staged
    work = fresh_dir(spark, "t_stream_tot")
    partial_src = fresh_dir(spark, "t_stream_partial")
    files = sorted(os.listdir(folder))
    os.symlink(f"{folder}/{files[0]}", f"{partial_src}/{files[0]}")
    first = read_ledger_stream(spark, f"{partial_src}/*", files_per_batch=1)
    stream_quarterly_claims_totals(spark, first, work)
    for name in files[1:]:
        os.symlink(f"{folder}/{name}", f"{partial_src}/{name}")
    rest = read_ledger_stream(spark, f"{partial_src}/*", files_per_batch=2)
    got = Counter(tuple(r) for r in stream_quarterly_claims_totals(spark, rest, work).collect())
    want = Counter(tuple(r) for r in quarterly_claims_by_insurer(claim_lines(ledger)).collect())
    assert got == want


def test_registry_stream_equals_latest_state(spark, small_dir):
    releases = read_table(spark, small_dir, "registry_releases")
    folder = fresh_dir(spark, "t_stream_rel")
    stage_in_order(releases, "release_date", folder, 4)
    work = fresh_dir(spark, "t_stream_dim")
    got = stream_registry_merge(spark, read_release_stream(spark, f"{folder}/*", files_per_batch=1), work)
    want = latest_states(releases).select(*got.columns)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_versions_split_across_files(spark, small_dir):
    """Lines of one archive version arriving in several micro-batches are all kept."""
    ledger = read_table(spark, small_dir, "ledger_lines")
    folder = fresh_dir(spark, "t_stream_split")
    for i in range(3):
        part = ledger.filter(F.col("line_no") % 3 == i).coalesce(1)
        part.write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            os.utime(f"{folder}/part{i}/{f}", (2_000_000 + i, 2_000_000 + i))
    work = fresh_dir(spark, "t_stream_split_work")
    stream = read_ledger_stream(spark, f"{folder}/*", files_per_batch=1)
    got = Counter(tuple(r) for r in stream_quarterly_claims_totals(spark, stream, work).collect())
    want = Counter(tuple(r) for r in quarterly_claims_by_insurer(claim_lines(ledger)).collect())
    assert got == want


def test_republished_archive_without_claims_supersedes(spark, small_dir):
    """A newer version of an archive that has no claim lines removes the older version's claims."""
    ledger = read_table(spark, small_dir, "ledger_lines")
    insurers = read_table(spark, small_dir, "insurers")
    target = sorted(r[0] for r in ledger.select("archive").distinct().collect())[0]
    # Made-up republication: the target archive again, a day later, with only non-claim accounts.
    newer = ledger.filter((F.col("archive") == target) & ~F.col("CD_CONTA_CONTABIL").startswith("411")).withColumn(
        "archive_modified", F.col("archive_modified") + F.expr("INTERVAL 1 DAY"))
    folder = fresh_dir(spark, "t_stream_sup")
    for i, part in enumerate([ledger, newer]):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            os.utime(f"{folder}/part{i}/{f}", (3_000_000 + i, 3_000_000 + i))
    both = ledger.unionByName(newer)
    work = fresh_dir(spark, "t_stream_sup_cons")
    got = stream_ledger_consolidation(spark, read_ledger_stream(spark, f"{folder}/*", files_per_batch=1), insurers,
                                      work)
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        tuple(r) for r in consolidate_expenses(both, insurers).collect())
    work = fresh_dir(spark, "t_stream_sup_tot")
    got = stream_quarterly_claims_totals(spark, read_ledger_stream(spark, f"{folder}/*", files_per_batch=1), work)
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        tuple(r) for r in quarterly_claims_by_insurer(claim_lines(both)).collect())


def test_stop_between_any_two_writes_loses_nothing(spark, small_dir):
    """A batch counts only once it is logged, and a replay after a stop at any write completes it."""
    ledger = read_table(spark, small_dir, "ledger_lines")
    first, second = (ledger.filter(F.col("line_no") % 2 == i) for i in range(2))
    work = fresh_dir(spark, "t_stream_stop")

    def totals():
        return Counter(tuple(r) for r in publish_totals(current_partials(spark, work)).collect())

    append_batch(spark, first, 0, work, totals_partial)
    before = totals()
    # As a stop leaves it: the second batch's lines are stored in part, its log entry is missing.
    stored = spark.read.parquet(f"{work}/partials/batch=0").limit(5)
    stored.write.parquet(f"{work}/partials/batch=1")
    assert totals() == before
    for _ in range(2):
        append_batch(spark, second, 1, work, totals_partial)
        assert totals() == Counter(tuple(r) for r in quarterly_claims_by_insurer(claim_lines(ledger)).collect())
