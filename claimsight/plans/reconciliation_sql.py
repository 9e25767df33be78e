"""Reference SQL (DuckDB dialect) for the reconciliation of the expense report."""

from claimsight.plans.expenses_sql import normalize_tax_id
from claimsight.plans.registry_sql import TAX_ID_REJECTS_SQL

EXPENSE_REPORT_RECONCILIATION_SQL = f"""
WITH e AS (
  SELECT DISTINCT ON (extract, row_no) extract, row_no, {normalize_tax_id('CNPJ')} AS CNPJ, RazaoSocial,
         TRY_CAST(TRY_CAST(ANO AS DOUBLE) AS INT) AS ANO, TRIMESTRE,
         CAST(round(TRY_CAST(ValorDespesas AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS v
  FROM expense_extracts
), o AS (
  SELECT e.*, r.reason, row_number() OVER (PARTITION BY r.reason IS NULL, CNPJ, RazaoSocial, ANO, TRIMESTRE, v
                                           ORDER BY extract, row_no) AS n,
         (SELECT count(*) FROM insurers i WHERE i.CNPJ = e.CNPJ) AS listed,
         (SELECT count(UF) FROM insurers i WHERE i.CNPJ = e.CNPJ) AS states
  FROM e LEFT JOIN ({TAX_ID_REJECTS_SQL}) r USING (extract, row_no)
), w AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN reason WHEN n > 1 THEN 'repeated' WHEN listed = 0 THEN 'unregistered'
                 WHEN states = 0 THEN 'no_state' ELSE 'reported' END AS outcome FROM o
)
SELECT extract, outcome, count(*) AS lines, sum(coalesce(v, 0)) AS amount,
       sum(CASE WHEN outcome = 'reported' THEN v * states ELSE 0 END) AS report_amount
FROM w GROUP BY ALL"""
