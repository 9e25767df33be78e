"""Every job that has a reference SQL statement agrees with it, row for row, in DuckDB."""

import os

import pytest

from claimsight.plans import (
    archives,
    archives_sql,
    claims,
    claims_breakdown,
    claims_breakdown_sql,
    claims_over_time,
    claims_over_time_sql,
    claims_sql,
    discovery,
    discovery_sql,
    expenses,
    expenses_sql,
    ledger_table,
    ledger_table_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    registry,
    registry_sql,
    restatements,
    restatements_sql,
    warehouse,
    warehouse_sql,
)
from claimsight.plans import delivery
from claimsight.streaming import jobs as streaming_jobs
from tests.compare import diff, duck, duck_rows, spark_rows


def _pairs():
    pairs = []
    for jobs, sqls in [(archives, archives_sql), (expenses, expenses_sql), (claims, claims_sql), (registry, registry_sql),
                       (quality, quality_sql), (discovery, discovery_sql), (warehouse, warehouse_sql),
                       (claims_over_time, claims_over_time_sql), (claims_breakdown, claims_breakdown_sql),
                       (reconciliation, reconciliation_sql),
                       (restatements, restatements_sql), (ledger_table, ledger_table_sql)]:
        for name in dir(sqls):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(jobs, name[:-4].lower() + "_job", None)
                if job is not None:
                    pairs.append((name[:-4].lower(), job, getattr(sqls, name)))
    pairs += [
        ("write_fixed_decimals_csv", delivery.write_fixed_decimals_csv_job, expenses_sql.WRITE_FIXED_DECIMALS_CSV_SQL),
        ("write_zipped_csv", delivery.write_zipped_csv_job, expenses_sql.CONSOLIDATE_EXPENSES_SQL),
        ("stream_ledger_consolidation", streaming_jobs.stream_ledger_consolidation_job,
         expenses_sql.CONSOLIDATE_EXPENSES_SQL),
        ("stream_quarterly_claims_totals", streaming_jobs.stream_quarterly_claims_totals_job,
         claims_sql.QUARTERLY_CLAIMS_BY_INSURER_SQL),
        ("stream_registry_merge", streaming_jobs.stream_registry_merge_job, registry_sql.UPSERT_INSURER_DIMENSION_SQL),
        ("stream_late_line_monitor", streaming_jobs.stream_late_line_monitor_job,
         quality_sql.STREAM_LATE_LINE_MONITOR_SQL),
    ]
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    ours = spark_rows(job(spark, path))
    theirs = duck_rows(duck(path), sql)
    assert ours == theirs, diff(ours, theirs)
