"""Reference SQL (DuckDB dialect) for the stored ledger table."""

from claimsight.plans.quality_sql import LEDGER_LINE_PARSING_SQL

COMPACT_LEDGER_TABLE_SQL = f"""
SELECT ANO, TRIMESTRE, count(DISTINCT (archive, archive_modified)) AS appends, ceil(count(*) / 5000000)::BIGINT AS files,
       count(*) AS lines, sum(saldo_final) AS closing
FROM ({LEDGER_LINE_PARSING_SQL}) GROUP BY ALL"""
