"""Reference SQL (DuckDB dialect) for the warehouse loads."""

from claimsight.plans.expenses_sql import CONSOLIDATE_EXPENSES_SQL, EXPENSE_REPORT_SQL, INSURER_EXPENSE_RANKING_SQL

_DIM = """
WITH r AS (
  SELECT REGISTRO_OPERADORA, CNPJ AS cnpj,
         row_number() OVER (ORDER BY TRY_CAST(trim(REGISTRO_OPERADORA) AS BIGINT) NULLS LAST, REGISTRO_OPERADORA)
           AS seq,
         CASE WHEN CNPJ IS NULL THEN 'null_key'
              WHEN length(REGISTRO_OPERADORA) > 20 OR length(CNPJ) > 14 OR coalesce(length(Razao_Social), 0) > 255
                   OR coalesce(length(Modalidade), 0) > 100 OR coalesce(length(UF), 0) > 2 THEN 'too_long' END AS r0
  FROM insurers
), f AS (SELECT cnpj, min(seq) AS s FROM r WHERE r0 IS NULL GROUP BY cnpj)
SELECT r.REGISTRO_OPERADORA, r.cnpj, r.seq,
       coalesce(r0, CASE WHEN r.seq <> f.s THEN 'duplicate_key' END) AS reason
FROM r LEFT JOIN f ON r.cnpj = f.cnpj"""

LOAD_INSURER_DIMENSION_SQL = f"SELECT REGISTRO_OPERADORA, cnpj, reason IS NULL AS accepted, reason FROM ({_DIM})"


def _facts(consolidated: str, first_id: str = "1") -> str:
    return f"""
WITH c AS (
  SELECT *, row_number() OVER (ORDER BY ANO NULLS FIRST, TRIMESTRE NULLS FIRST, CNPJ NULLS FIRST,
                               ValorDespesas NULLS FIRST, RazaoSocial NULLS FIRST) AS seq
  FROM ({consolidated})
), d AS (SELECT DISTINCT cnpj FROM ({_DIM}) WHERE reason IS NULL
), k AS (
  SELECT c.*, CASE WHEN c.CNPJ IS NOT NULL AND d.cnpj IS NULL THEN 'unknown_cnpj' END AS reason
  FROM c LEFT JOIN d ON c.CNPJ = d.cnpj
)
SELECT seq, CASE WHEN reason IS NULL
                 THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) - 1 + {first_id} END AS id,
       CNPJ AS cnpj, ANO AS ano, TRY_CAST(substr(TRIMESTRE, 1, 1) AS INT) AS trimestre,
       ValorDespesas AS valor_despesa, reason IS NULL AS accepted, reason
FROM k"""


LOAD_EXPENSE_FACTS_SQL = _facts(CONSOLIDATE_EXPENSES_SQL)

_SUMMARY = f"""
WITH r AS (
  SELECT CAST(rank AS BIGINT) AS seq, RazaoSocial AS razao_social, UF AS uf,
         CAST(round(CAST(Total_Despesas AS DECIMAL(28,4)), 2) AS DECIMAL(18,2)) AS total_despesas,
         CAST(round(CAST(Media_Despesas AS DECIMAL(28,4)), 2) AS DECIMAL(18,2)) AS media_despesas,
         CAST(round(CAST(Desvio_Padrao AS DECIMAL(28,4)), 2) AS DECIMAL(18,2)) AS desvio_padrao,
         CASE WHEN RazaoSocial IS NULL OR UF IS NULL THEN 'null_key'
              WHEN length(RazaoSocial) > 255 OR length(UF) > 2 THEN 'too_long' END AS r0
  FROM ({{report}})
), f AS (SELECT razao_social, uf, min(seq) AS s FROM r WHERE r0 IS NULL GROUP BY ALL)
SELECT r.*, coalesce(r0, CASE WHEN r.seq <> f.s THEN 'duplicate_key' END) AS reason
FROM r LEFT JOIN f ON r.razao_social = f.razao_social AND r.uf = f.uf"""

LOAD_EXPENSE_SUMMARY_SQL = (
    "SELECT razao_social, uf, total_despesas, media_despesas, desvio_padrao, reason IS NULL AS accepted, reason "
    f"FROM ({_SUMMARY.format(report=EXPENSE_REPORT_SQL)})")

APPEND_EXPENSE_FACTS_SQL = f"""
WITH b1 AS ({_facts(f"SELECT * FROM ({CONSOLIDATE_EXPENSES_SQL}) WHERE ANO IS NULL OR ANO <= 2024")}),
b2 AS ({_facts(f"SELECT * FROM ({CONSOLIDATE_EXPENSES_SQL}) WHERE ANO = 2025",
               "(SELECT coalesce(max(id), 0) + 1 FROM b1)")})
SELECT 1 AS batch, * FROM b1 UNION ALL SELECT 2, * FROM b2"""

WRITE_FACTS_BY_PERIOD_SQL = f"""
SELECT id, cnpj, ano, trimestre, valor_despesa FROM ({LOAD_EXPENSE_FACTS_SQL}) WHERE accepted"""

WRITE_FACTS_BUCKETED_SQL = WRITE_FACTS_BY_PERIOD_SQL

EXPENSES_FOR_PERIOD_SQL = f"SELECT * FROM ({CONSOLIDATE_EXPENSES_SQL}) WHERE ANO = 2025 AND TRIMESTRE = '2T'"

EXPENSES_FOR_TAX_ID_SQL = f"""
SELECT * FROM ({CONSOLIDATE_EXPENSES_SQL})
WHERE CNPJ = (SELECT CNPJ FROM insurers WHERE REGISTRO_OPERADORA = '419991' LIMIT 1)"""

LOAD_WAREHOUSE_SQL = f"""
SELECT 'operadoras_cadastrais' AS target, seq, reason IS NULL AS accepted, reason, CAST(NULL AS BIGINT) AS id
FROM ({_DIM})
UNION ALL
SELECT 'despesas_consolidadas', seq, accepted, reason, id FROM ({LOAD_EXPENSE_FACTS_SQL})
UNION ALL
SELECT 'despesas_agregadas', seq, reason IS NULL, reason, NULL
FROM ({_SUMMARY.format(report=INSURER_EXPENSE_RANKING_SQL)})"""
