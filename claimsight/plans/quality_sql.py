"""Reference SQL (DuckDB dialect) for the ledger quality jobs."""

from claimsight.plans.claims_sql import CURRENT_LINES_CTE
from claimsight.plans.expenses_sql import locale_amount, registration, statement_date

_TYPED = f"""typed AS (
  SELECT DISTINCT ON (archive, archive_modified, member, line_no) *,
         {registration('REG_ANS')} AS registration, {statement_date('DATA')} AS d,
         {locale_amount('VL_SALDO_INICIAL')} AS si, {locale_amount('VL_SALDO_FINAL')} AS sf
  FROM ledger_lines
)"""

LEDGER_LINE_PARSING_SQL = f"""WITH {_TYPED}
SELECT archive, archive_modified, member, line_no, registration, CD_CONTA_CONTABIL AS account,
       d AS statement_date, CAST(year(d) AS INT) AS ANO, CAST(quarter(d) AS VARCHAR) || 'T' AS TRIMESTRE,
       si AS saldo_inicial, sf AS saldo_final
FROM typed"""

LEDGER_PARSE_QUARANTINE_SQL = f"""WITH {_TYPED}
SELECT archive, archive_modified, member, line_no, 'missing_date' AS problem, CAST(NULL AS VARCHAR) AS raw
  FROM typed WHERE DATA IS NULL
UNION ALL SELECT archive, archive_modified, member, line_no, 'bad_date', DATA FROM typed
  WHERE DATA IS NOT NULL AND d IS NULL
UNION ALL SELECT archive, archive_modified, member, line_no, 'missing_amount', NULL FROM typed
  WHERE VL_SALDO_FINAL IS NULL
UNION ALL SELECT archive, archive_modified, member, line_no, 'bad_amount', VL_SALDO_FINAL FROM typed
  WHERE VL_SALDO_FINAL IS NOT NULL AND sf IS NULL
UNION ALL SELECT archive, archive_modified, member, line_no, 'bad_registration', REG_ANS FROM typed
  WHERE NOT coalesce(regexp_full_match(trim(REG_ANS), '[0-9]+'), false)"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT archive, archive_modified, member, line_no, count(*) AS copies FROM ledger_lines
GROUP BY ALL HAVING count(*) >= 2"""

NUMBER_LEDGER_ROWS_SQL = """
SELECT archive, archive_modified, member, line_no,
       row_number() OVER (ORDER BY archive_modified, archive, member, line_no) - 1 AS row_number
FROM (SELECT DISTINCT archive, archive_modified, member, line_no FROM ledger_lines)"""

RESTATED_LINES_SQL = f"""
WITH v AS (
  SELECT archive, archive_modified,
         row_number() OVER (PARTITION BY archive ORDER BY archive_modified DESC) AS rk,
         count(*) OVER (PARTITION BY archive) AS nv
  FROM (SELECT DISTINCT archive, archive_modified FROM ledger_lines)
), l AS (
  SELECT DISTINCT ON (l.archive, l.archive_modified, member, line_no) l.*, v.rk
  FROM ledger_lines l JOIN v ON l.archive = v.archive AND l.archive_modified = v.archive_modified
  WHERE v.nv >= 2 AND v.rk <= 2
), g AS (
  SELECT archive, rk, REG_ANS, CD_CONTA_CONTABIL, DATA, sum({locale_amount('VL_SALDO_FINAL')}) AS value,
         count(*) AS n FROM l GROUP BY ALL
), a AS (SELECT * FROM g WHERE rk = 1), b AS (SELECT * FROM g WHERE rk = 2)
SELECT coalesce(a.archive, b.archive) AS archive, coalesce(a.REG_ANS, b.REG_ANS) AS REG_ANS,
       coalesce(a.CD_CONTA_CONTABIL, b.CD_CONTA_CONTABIL) AS CD_CONTA_CONTABIL,
       CASE WHEN a.rk IS NOT NULL THEN a.DATA ELSE b.DATA END AS DATA,
       CAST(b.value AS DECIMAL(28,2)) AS previous_value, CAST(a.value AS DECIMAL(28,2)) AS latest_value,
       coalesce(b.n, 0) AS previous_lines, coalesce(a.n, 0) AS latest_lines
FROM a FULL OUTER JOIN b ON a.archive = b.archive AND a.REG_ANS = b.REG_ANS
  AND a.CD_CONTA_CONTABIL = b.CD_CONTA_CONTABIL AND a.DATA IS NOT DISTINCT FROM b.DATA
WHERE b.value IS DISTINCT FROM a.value"""

LATE_FILED_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}, t AS (
  SELECT archive, {statement_date('DATA')} AS d,
         CASE WHEN regexp_full_match(archive, '[1-4]T[0-9]{{4}}\\.zip')
              THEN CAST(substr(archive, 3, 4) AS INT) * 4 + CAST(substr(archive, 1, 1) AS INT) - 1 END AS aq
  FROM cur
), r AS (SELECT *, year(d) * 4 + quarter(d) - 1 AS rq FROM t WHERE d IS NOT NULL)
SELECT archive, CAST(year(d) AS INT) AS ANO, CAST(quarter(d) AS INT) AS TRIMESTRE,
       CAST(max(aq - rq) AS INT) AS quarters_late, count(*) AS lines
FROM r WHERE rq < aq GROUP BY ALL"""

PARENT_CHILD_DOUBLE_COUNT_SQL = f"""WITH {CURRENT_LINES_CTE}, c AS (
  SELECT archive, REG_ANS, DATA, CD_CONTA_CONTABIL AS code, count(*) AS n,
         sum(CASE WHEN {locale_amount('VL_SALDO_FINAL')} > 0 THEN {locale_amount('VL_SALDO_FINAL')} END) AS pos
  FROM cur WHERE starts_with(CD_CONTA_CONTABIL, '411') GROUP BY ALL
)
SELECT p.archive, p.REG_ANS, p.DATA, p.code AS parent, ch.code AS child, p.n AS parent_lines,
       ch.n AS child_lines, CAST(coalesce(ch.pos, 0) AS DECIMAL(28,2)) AS overlap
FROM c p JOIN c ch ON p.archive = ch.archive AND p.REG_ANS = ch.REG_ANS AND p.DATA IS NOT DISTINCT FROM ch.DATA
  AND starts_with(ch.code, p.code) AND length(ch.code) > length(p.code)"""

ACCOUNT_CODE_CATALOG_SQL = """
WITH l AS (SELECT DISTINCT ON (archive, archive_modified, member, line_no) * FROM ledger_lines),
d AS (SELECT CD_CONTA_CONTABIL, DESCRICAO, count(*) AS n FROM l GROUP BY ALL)
SELECT CD_CONTA_CONTABIL, sum(n) AS lines, count(DESCRICAO) AS descriptions,
       arg_min(DESCRICAO, (-n, DESCRICAO)) FILTER (WHERE DESCRICAO IS NOT NULL) AS top_description,
       starts_with(CD_CONTA_CONTABIL, '411') AS is_claim
FROM d GROUP BY CD_CONTA_CONTABIL"""

LEDGER_QUALITY_BY_ARCHIVE_SQL = f"""
WITH k AS (SELECT DISTINCT {registration('REGISTRO_OPERADORA')} AS r FROM insurers),
c AS (SELECT archive, archive_modified, count(*) AS rows FROM ledger_lines GROUP BY ALL),
{_TYPED}
SELECT t.archive, t.archive_modified, any_value(c.rows) AS rows, count(*) AS lines,
       count(*) FILTER (WHERE d IS NULL) AS bad_date, count(*) FILTER (WHERE sf IS NULL) AS bad_amount,
       count(*) FILTER (WHERE k.r IS NULL) AS unknown_registration
FROM typed t JOIN c ON c.archive = t.archive AND c.archive_modified = t.archive_modified
LEFT JOIN k ON k.r = t.registration
GROUP BY t.archive, t.archive_modified"""

STREAM_LATE_LINE_MONITOR_SQL = f"""
WITH l AS (SELECT DISTINCT ON (archive, archive_modified, member, line_no) * FROM ledger_lines),
t AS (
  SELECT archive, archive_modified, {statement_date('DATA')} AS d,
         CASE WHEN regexp_full_match(archive, '[1-4]T[0-9]{{4}}\\.zip')
              THEN CAST(substr(archive, 3, 4) AS INT) * 4 + CAST(substr(archive, 1, 1) AS INT) - 1 END AS aq
  FROM l
)
SELECT archive, archive_modified, count(*) AS late_lines,
       CAST(min((year(d), quarter(d)))[1] AS INT) AS oldest_ano,
       CAST(min((year(d), quarter(d)))[2] AS INT) AS oldest_trimestre
FROM t WHERE d IS NOT NULL AND year(d) * 4 + quarter(d) - 1 < aq GROUP BY ALL"""
