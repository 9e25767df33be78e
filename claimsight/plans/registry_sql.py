"""Reference SQL (DuckDB dialect) for the registry jobs."""

from claimsight.plans.expenses_sql import digits_hold, normalize_tax_id, tax_id_valid


def _status(z: str) -> str:
    return f"""CASE WHEN {z} IS NULL THEN 'missing'
     WHEN NOT regexp_full_match({z}, '[0-9]+') THEN 'not_digits'
     WHEN length({z}) <> 14 THEN 'wrong_length'
     WHEN {z} = '00000000000000' THEN 'all_zeros'
     WHEN NOT {digits_hold(z)} THEN 'check_digit' ELSE 'valid' END"""


REGISTRY_TAX_ID_AUDIT_SQL = f"""
SELECT REGISTRO_OPERADORA, CNPJ, n AS normalized, {_status('n')} AS status
FROM (SELECT *, {normalize_tax_id('CNPJ')} AS n FROM insurers)"""

REPAIR_TAX_IDS_SQL = f"""
SELECT raw, n AS normalized, coalesce({tax_id_valid('n')}, false) AS valid, rows FROM (
  SELECT CNPJ AS raw, {normalize_tax_id('CNPJ')} AS n, count(*) AS rows
  FROM expense_extracts WHERE CNPJ IS NOT NULL GROUP BY CNPJ)"""

TAX_ID_REJECTS_SQL = f"""
SELECT extract, row_no, reason FROM (
  SELECT extract, row_no,
    CASE WHEN CNPJ IS NULL THEN 'missing_cnpj'
         WHEN NOT coalesce({tax_id_valid('n')}, false) THEN 'bad_cnpj'
         WHEN v IS NULL THEN 'bad_amount'
         WHEN v <= 0 THEN 'not_positive'
         WHEN RazaoSocial IS NULL THEN 'missing_name' END AS reason
  FROM (SELECT DISTINCT ON (extract, row_no) *, {normalize_tax_id('CNPJ')} AS n,
               CAST(round(TRY_CAST(ValorDespesas AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS v
        FROM expense_extracts)
) WHERE reason IS NOT NULL"""

_NAME_KEY = "regexp_replace(strip_accents(upper({c})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"

RECOVER_REJECTED_EXPENSES_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (e.extract, e.row_no) e.extract, e.row_no, {_NAME_KEY.format(c='e.RazaoSocial')} AS k,
         CAST(round(TRY_CAST(e.ValorDespesas AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount
  FROM expense_extracts e JOIN ({TAX_ID_REJECTS_SQL}) t USING (extract, row_no) WHERE t.reason IN ('missing_cnpj', 'bad_cnpj')
), i AS (
  SELECT DISTINCT {_NAME_KEY.format(c='Razao_Social')} AS k, normalized
  FROM insurers JOIN ({REGISTRY_TAX_ID_AUDIT_SQL}) a USING (REGISTRO_OPERADORA) WHERE a.status = 'valid'
), n AS (SELECT k, count(*) AS n, min(normalized) AS id FROM i GROUP BY k)
SELECT extract, row_no, CASE WHEN coalesce(r.k, '') = '' THEN 'no_name' WHEN n IS NULL THEN 'unknown'
                             WHEN n = 1 THEN 'recovered' ELSE 'ambiguous' END,
       CASE WHEN n = 1 AND r.k <> '' THEN id END, amount
FROM r LEFT JOIN n USING (k)"""

SHARED_TAX_ID_REGISTRATIONS_SQL = """
SELECT CNPJ, count(*) AS registrations, list_sort(list(REGISTRO_OPERADORA)) AS registration_list,
       list_sort(list(DISTINCT Razao_Social) FILTER (WHERE Razao_Social IS NOT NULL)) AS names
FROM insurers WHERE CNPJ IS NOT NULL GROUP BY CNPJ HAVING count(*) >= 2"""

NAMESAKE_INSURERS_SQL = """
SELECT Razao_Social, list_sort(list(DISTINCT CNPJ) FILTER (WHERE CNPJ IS NOT NULL)) AS cnpjs,
       list_sort(list(DISTINCT UF) FILTER (WHERE UF IS NOT NULL)) AS states
FROM insurers WHERE Razao_Social IS NOT NULL GROUP BY Razao_Social
HAVING count(DISTINCT CNPJ) >= 2"""

_REGISTRY_COLUMNS = ("REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Nome_Fantasia", "Modalidade", "Cidade",
                     "UF", "Data_Registro_ANS")
_REGISTRY_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM insurers" for c in _REGISTRY_COLUMNS)

REGISTRY_QUALITY_REPORT_SQL = f"""
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s*')) AS blanks,
       count(*) FILTER (WHERE regexp_matches(value, '^\\s|\\s$')) AS padded,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INT) AS max_length
FROM ({_REGISTRY_LONG})
GROUP BY column_name"""

UPSERT_INSURER_DIMENSION_SQL = """
SELECT REGISTRO_OPERADORA, CNPJ, Razao_Social, Modalidade, UF, Data_Registro_ANS, situacao,
       release_date AS last_release FROM (
  SELECT *, row_number() OVER (PARTITION BY REGISTRO_OPERADORA ORDER BY release_date DESC,
         UF DESC NULLS LAST, Razao_Social DESC NULLS LAST, CNPJ DESC NULLS LAST,
         Modalidade DESC NULLS LAST, Data_Registro_ANS DESC NULLS LAST, situacao DESC NULLS LAST) AS rn
  FROM registry_releases) WHERE rn = 1"""

INSURER_DIMENSION_HISTORY_SQL = """
WITH pr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY REGISTRO_OPERADORA, release_date ORDER BY
           UF DESC NULLS LAST, Razao_Social DESC NULLS LAST, CNPJ DESC NULLS LAST,
           Modalidade DESC NULLS LAST, Data_Registro_ANS DESC NULLS LAST, situacao DESC NULLS LAST) AS rn
    FROM registry_releases) WHERE rn = 1
), m AS (
  SELECT *, lag(row(CNPJ, Razao_Social, Modalidade, UF, Data_Registro_ANS, situacao))
              OVER (PARTITION BY REGISTRO_OPERADORA ORDER BY release_date) AS prev
  FROM pr
), s AS (
  SELECT * FROM m WHERE prev IS NULL
     OR prev IS DISTINCT FROM row(CNPJ, Razao_Social, Modalidade, UF, Data_Registro_ANS, situacao)
)
SELECT REGISTRO_OPERADORA, release_date AS valid_from,
       lead(release_date) OVER (PARTITION BY REGISTRO_OPERADORA ORDER BY release_date) AS valid_to,
       lead(release_date) OVER (PARTITION BY REGISTRO_OPERADORA ORDER BY release_date) IS NULL AS is_current,
       CNPJ, Razao_Social, Modalidade, UF, Data_Registro_ANS, situacao
FROM s"""

REGISTRY_RELEASE_DIFF_SQL = f"""
WITH f AS ({UPSERT_INSURER_DIMENSION_SQL}), j AS (
  SELECT coalesce(i.REGISTRO_OPERADORA, f.REGISTRO_OPERADORA) AS REGISTRO_OPERADORA,
         i.REGISTRO_OPERADORA IS NOT NULL AS in_cur, f.REGISTRO_OPERADORA IS NOT NULL AS in_feed,
         list_filter([CASE WHEN i.CNPJ IS DISTINCT FROM f.CNPJ THEN 'CNPJ' END,
                      CASE WHEN i.Razao_Social IS DISTINCT FROM f.Razao_Social THEN 'Razao_Social' END,
                      CASE WHEN i.Modalidade IS DISTINCT FROM f.Modalidade THEN 'Modalidade' END,
                      CASE WHEN i.UF IS DISTINCT FROM f.UF THEN 'UF' END], lambda x: x IS NOT NULL) AS ch
  FROM insurers i FULL OUTER JOIN f ON i.REGISTRO_OPERADORA = f.REGISTRO_OPERADORA
)
SELECT REGISTRO_OPERADORA,
       CASE WHEN NOT in_feed THEN 'added' WHEN NOT in_cur THEN 'missing' ELSE 'changed' END AS status,
       CASE WHEN in_feed AND in_cur THEN ch ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT in_feed OR NOT in_cur OR len(ch) > 0"""

INSURER_ENTITY_RESOLUTION_SQL = """
WITH RECURSIVE n AS (
  SELECT REGISTRO_OPERADORA AS node, TRY_CAST(REGISTRO_OPERADORA AS BIGINT) AS num,
         CASE WHEN length(replace(replace(replace(CNPJ, '.', ''), '-', ''), '/', '')) < 14
              THEN lpad(replace(replace(replace(CNPJ, '.', ''), '-', ''), '/', ''), 14, '0')
              ELSE replace(replace(replace(CNPJ, '.', ''), '-', ''), '/', '') END AS tk,
         upper(trim(Razao_Social)) AS nk
  FROM insurers
), e AS (
  SELECT a.node AS src, b.node AS dst FROM n a JOIN n b ON a.tk = b.tk
  UNION SELECT a.node, b.node FROM n a JOIN n b ON a.nk = b.nk
  UNION SELECT node, node FROM n
), reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
), comp AS (
  SELECT r.src AS node, min(n.num) AS entity, count(DISTINCT r.dst) AS size
  FROM reach r JOIN n ON n.node = r.dst GROUP BY r.src
)
SELECT node AS REGISTRO_OPERADORA, entity, size FROM comp"""

REGISTRY_CHANGES_BY_RELEASE_SQL = f"""
WITH h AS ({INSURER_DIMENSION_HISTORY_SQL}), m AS (
  SELECT valid_from AS release_date, situacao, Razao_Social, UF,
         lag(valid_from) OVER w AS pv, lag(situacao) OVER w AS ps, lag(Razao_Social) OVER w AS pr,
         lag(UF) OVER w AS pu
  FROM h WINDOW w AS (PARTITION BY REGISTRO_OPERADORA ORDER BY valid_from)
)
SELECT release_date,
       count(*) FILTER (WHERE pv IS NULL) AS added,
       count(*) FILTER (WHERE pv IS NOT NULL AND situacao = 'CANCELADA' AND ps IS DISTINCT FROM 'CANCELADA')
         AS cancelled,
       count(*) FILTER (WHERE pv IS NOT NULL AND pr IS DISTINCT FROM Razao_Social) AS renamed,
       count(*) FILTER (WHERE pv IS NOT NULL AND pu IS DISTINCT FROM UF) AS moved_state
FROM m GROUP BY release_date"""
