"""Reference SQL (DuckDB dialect) for restatements: every state of the ledger is consolidated anew."""

from claimsight.plans.expenses_sql import locale_amount, registration, statement_date
from claimsight.plans.warehouse_sql import LOAD_EXPENSE_FACTS_SQL

_FIRST_LOAD = LOAD_EXPENSE_FACTS_SQL.replace("max(archive_modified) AS m", "min(archive_modified) AS m")

SYNC_RESTATED_FACTS_SQL = f"""
WITH one AS (SELECT * FROM ({_FIRST_LOAD}) WHERE accepted), two AS (SELECT * FROM ({LOAD_EXPENSE_FACTS_SQL}) WHERE accepted),
j AS (
  SELECT one.id AS old, two.id AS new, coalesce(one.cnpj, two.cnpj) AS cnpj, coalesce(one.ano, two.ano) AS ano,
         coalesce(one.trimestre, two.trimestre) AS trimestre, coalesce(one.valor_despesa, two.valor_despesa) AS valor_despesa
  FROM one FULL JOIN two ON one.cnpj IS NOT DISTINCT FROM two.cnpj AND one.ano IS NOT DISTINCT FROM two.ano
    AND one.trimestre IS NOT DISTINCT FROM two.trimestre AND one.valor_despesa = two.valor_despesa
)
SELECT coalesce(old, (SELECT max(id) FROM one) + row_number() OVER (PARTITION BY old IS NULL ORDER BY new)) AS id, cnpj, ano,
       trimestre, valor_despesa, CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'kept' END AS status
FROM j"""

_SUMS = """SELECT r.archive, r.t, a.CNPJ, a.ANO, a.TRIMESTRE, sum(amount) AS total
  FROM (SELECT DISTINCT r.archive, r.t, a.CNPJ, a.ANO, a.TRIMESTRE, a.amount
        FROM restated r JOIN amounts a ON a.archive_modified = CASE WHEN a.archive = r.archive THEN r.{version}
          ELSE (SELECT max(t) FROM versions v WHERE v.archive = a.archive AND v.t <= r.t) END) a
  JOIN restated r ON r.archive = a.archive AND r.t = a.t GROUP BY ALL"""

LATE_RESTATEMENT_IMPACT_SQL = f"""
WITH versions AS (
  SELECT archive, archive_modified AS t, lag(archive_modified) OVER (PARTITION BY archive ORDER BY archive_modified) AS previous
  FROM (SELECT DISTINCT archive, archive_modified FROM ledger_lines)
), restated AS (SELECT * FROM versions WHERE previous IS NOT NULL), amounts AS (
  SELECT DISTINCT l.archive, l.archive_modified, i.CNPJ, year({statement_date('l.DATA')})::INT AS ANO,
         quarter({statement_date('l.DATA')})::VARCHAR || 'T' AS TRIMESTRE, {locale_amount('l.VL_SALDO_FINAL')} AS amount
  FROM ledger_lines l LEFT JOIN insurers i ON {registration('l.REG_ANS')} = {registration('i.REGISTRO_OPERADORA')}
  WHERE starts_with(l.CD_CONTA_CONTABIL, '411') AND {locale_amount('l.VL_SALDO_FINAL')} > 0
), a AS ({_SUMS.format(version='t')}), b AS ({_SUMS.format(version='previous')})
SELECT k.archive, k.t AS archive_modified, k.CNPJ, k.ANO, k.TRIMESTRE, coalesce(b.total, 0) AS before, coalesce(a.total, 0) AS after,
       coalesce(a.total, 0) - coalesce(b.total, 0) AS change
FROM (SELECT DISTINCT archive, t, CNPJ, ANO, TRIMESTRE FROM (FROM a UNION ALL FROM b)) k
LEFT JOIN a ON (a.archive, a.t) = (k.archive, k.t) AND (a.CNPJ, a.ANO, a.TRIMESTRE) IS NOT DISTINCT FROM (k.CNPJ, k.ANO, k.TRIMESTRE)
LEFT JOIN b ON (b.archive, b.t) = (k.archive, k.t) AND (b.CNPJ, b.ANO, b.TRIMESTRE) IS NOT DISTINCT FROM (k.CNPJ, k.ANO, k.TRIMESTRE)
WHERE coalesce(a.total, 0) <> coalesce(b.total, 0)"""
