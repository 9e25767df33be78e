"""Reference SQL (DuckDB dialect) for the claim analytics."""

from claimsight.plans.expenses_sql import locale_amount, registration, statement_date

# Lines of each archive's newest version, each line once.
CURRENT_LINES_CTE = """cur AS (
  SELECT DISTINCT l.* FROM ledger_lines l
  JOIN (SELECT archive, max(archive_modified) AS m FROM ledger_lines GROUP BY archive) v
    ON l.archive = v.archive AND l.archive_modified = v.m
)"""

# Claim lines with registration, year, quarter and amount.
CLAIMS_CTE = f"""{CURRENT_LINES_CTE}, parsed AS (
  SELECT archive, archive_modified, member, line_no, REG_ANS, CD_CONTA_CONTABIL,
         {registration('REG_ANS')} AS registration,
         {statement_date('DATA')} AS d,
         {locale_amount('VL_SALDO_FINAL')} AS amount,
         {locale_amount('VL_SALDO_INICIAL')} AS opening
  FROM cur WHERE starts_with(CD_CONTA_CONTABIL, '411')
), claims AS (
  SELECT *, CAST(year(d) AS INT) AS ANO, CAST(quarter(d) AS INT) AS TRIMESTRE FROM parsed
  WHERE d IS NOT NULL AND amount > 0 AND registration IS NOT NULL
), reg AS (
  SELECT {registration('REGISTRO_OPERADORA')} AS registration, * FROM insurers
), quarterly AS (
  SELECT registration, ANO, TRIMESTRE, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS lines
  FROM claims GROUP BY ALL
)"""

QUARTERLY_CLAIMS_BY_INSURER_SQL = f"WITH {CLAIMS_CTE} SELECT * FROM quarterly"

CLAIMS_BY_STATE_QUARTER_SQL = f"""WITH {CLAIMS_CTE}
SELECT r.UF, q.ANO, q.TRIMESTRE, CAST(sum(q.total) AS DECIMAL(28,2)) AS total,
       count(DISTINCT q.registration) AS insurers, sum(q.lines) AS lines
FROM quarterly q LEFT JOIN reg r ON q.registration = r.registration GROUP BY ALL"""

CLAIMS_BY_MODALITY_YEAR_SQL = f"""WITH {CLAIMS_CTE}
SELECT r.Modalidade, c.ANO, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total,
       count(DISTINCT c.registration) AS insurers,
       CAST(sum(c.amount) AS DOUBLE) / count(DISTINCT c.registration) AS mean_per_insurer
FROM claims c LEFT JOIN reg r ON c.registration = r.registration GROUP BY ALL"""

CLAIMS_ROLLUP_STATE_MODALITY_SQL = f"""WITH {CLAIMS_CTE}
SELECT CASE grouping(r.UF, r.Modalidade) WHEN 0 THEN 'state_kind' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       r.UF, r.Modalidade, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total, count(*) AS lines
FROM claims c LEFT JOIN reg r ON c.registration = r.registration
GROUP BY ROLLUP (r.UF, r.Modalidade)"""

TOP_INSURERS_PER_STATE_SQL = f"""WITH {CLAIMS_CTE}, s AS (
  SELECT r.UF, c.registration, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total
  FROM claims c JOIN reg r ON c.registration = r.registration WHERE r.UF IS NOT NULL GROUP BY ALL
)
SELECT UF, rank, registration, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY UF ORDER BY total DESC, registration) AS INT) AS rank FROM s
) WHERE rank <= 10"""

CLAIMS_QUARTER_OVER_QUARTER_SQL = f"""WITH {CLAIMS_CTE}
SELECT q.registration, q.ANO, q.TRIMESTRE, q.total, p.total AS prev_total,
       CAST(q.total - p.total AS DECIMAL(29,2)) AS change
FROM quarterly q LEFT JOIN quarterly p
  ON p.registration = q.registration AND p.ANO * 4 + p.TRIMESTRE = q.ANO * 4 + q.TRIMESTRE - 1"""

CLAIMS_YEAR_OVER_YEAR_SQL = f"""WITH {CLAIMS_CTE}, y AS (
  SELECT registration, ANO, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM claims GROUP BY ALL
)
SELECT y.registration, y.ANO, y.total, p.total AS prev_total,
       CAST(y.total AS DOUBLE) / CAST(p.total AS DOUBLE) - 1 AS growth
FROM y LEFT JOIN y p ON p.registration = y.registration AND p.ANO = y.ANO - 1"""

INSURER_SHARE_OF_STATE_SQL = f"""WITH {CLAIMS_CTE}, s AS (
  SELECT r.UF, c.registration, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total
  FROM claims c JOIN reg r ON c.registration = r.registration WHERE r.UF IS NOT NULL GROUP BY ALL
)
SELECT UF, registration, total, CAST(sum(total) OVER (PARTITION BY UF) AS DECIMAL(28,2)) AS state_total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY UF) AS DOUBLE) AS share
FROM s"""

CLAIMS_RUNNING_TOTAL_SQL = f"""WITH {CLAIMS_CTE}
SELECT registration, ANO, TRIMESTRE, total,
       CAST(sum(total) OVER (PARTITION BY registration, ANO ORDER BY TRIMESTRE) AS DECIMAL(28,2)) AS ytd_total
FROM quarterly"""

CLAIMS_CONCENTRATION_SQL = f"""WITH {CLAIMS_CTE}, t AS (
  SELECT ANO, TRIMESTRE, count(*) AS insurers, CAST(sum(total) AS DECIMAL(28,2)) AS quarter_total,
         max(total) AS top FROM quarterly GROUP BY ALL
)
SELECT t.ANO, t.TRIMESTRE, t.insurers, t.quarter_total,
       CAST(t.top AS DOUBLE) / CAST(t.quarter_total AS DOUBLE) AS top_share,
       sum(pow(CAST(q.total AS DOUBLE) / CAST(t.quarter_total AS DOUBLE), 2)) AS hhi
FROM t JOIN quarterly q ON q.ANO = t.ANO AND q.TRIMESTRE = t.TRIMESTRE
GROUP BY t.ANO, t.TRIMESTRE, t.insurers, t.quarter_total, t.top"""

INSURERS_WITHOUT_CLAIMS_SQL = f"""WITH {CLAIMS_CTE}, latest AS (
  SELECT ANO, TRIMESTRE FROM claims ORDER BY ANO DESC, TRIMESTRE DESC LIMIT 1
)
SELECT r.REGISTRO_OPERADORA, r.Razao_Social, r.UF, latest.ANO, latest.TRIMESTRE
FROM reg r, latest
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.registration = r.registration
                  AND c.ANO = latest.ANO AND c.TRIMESTRE = latest.TRIMESTRE)"""

UNREGISTERED_FILERS_SQL = f"""WITH {CURRENT_LINES_CTE}, p AS (
  SELECT {registration('REG_ANS')} AS registration,
         CASE WHEN starts_with(CD_CONTA_CONTABIL, '411') AND {statement_date('DATA')} IS NOT NULL
                   AND {locale_amount('VL_SALDO_FINAL')} > 0 THEN {locale_amount('VL_SALDO_FINAL')} END AS claim
  FROM cur
)
SELECT registration, count(*) AS lines, CAST(coalesce(sum(claim), 0) AS DECIMAL(28,2)) AS claim_total
FROM p WHERE registration IS NOT NULL
  AND registration NOT IN (SELECT {registration('REGISTRO_OPERADORA')} FROM insurers
                           WHERE {registration('REGISTRO_OPERADORA')} IS NOT NULL)
GROUP BY registration"""

INSURER_ACTIVITY_SPAN_SQL = f"""WITH {CLAIMS_CTE}, s AS (
  SELECT registration, min(ANO * 4 + TRIMESTRE - 1) AS f, max(ANO * 4 + TRIMESTRE - 1) AS l,
         count(*) AS quarters_filed FROM quarterly GROUP BY registration
)
SELECT registration, CAST(f // 4 AS INT) AS first_ano, CAST(f % 4 + 1 AS INT) AS first_trimestre,
       CAST(l // 4 AS INT) AS last_ano, CAST(l % 4 + 1 AS INT) AS last_trimestre, quarters_filed,
       CAST(l - f + 1 - quarters_filed AS BIGINT) AS gaps
FROM s"""

MISSING_QUARTER_FILINGS_SQL = f"""WITH {CLAIMS_CTE}, s AS (
  SELECT registration, min(ANO * 4 + TRIMESTRE - 1) AS f, max(ANO * 4 + TRIMESTRE - 1) AS l
  FROM quarterly GROUP BY registration
), g AS (
  SELECT registration, unnest(range(f + 1, l)) AS qi FROM s
)
SELECT g.registration, CAST(qi // 4 AS INT) AS ANO, CAST(qi % 4 + 1 AS INT) AS TRIMESTRE FROM g
WHERE NOT EXISTS (SELECT 1 FROM quarterly q WHERE q.registration = g.registration
                  AND q.ANO * 4 + q.TRIMESTRE - 1 = g.qi)"""

EXPENSE_OUTLIERS_SQL = f"""WITH {CLAIMS_CTE}, s AS (
  SELECT registration, count(*) AS n, avg(CAST(total AS DOUBLE)) AS mu,
         stddev_samp(CAST(total AS DOUBLE)) AS sd FROM quarterly GROUP BY registration
)
SELECT * FROM (
  SELECT q.registration, q.ANO, q.TRIMESTRE, q.total, (CAST(q.total AS DOUBLE) - s.mu) / s.sd AS z
  FROM quarterly q JOIN s ON q.registration = s.registration WHERE s.n >= 3 AND s.sd > 0
) WHERE abs(z) >= 3"""

ACCOUNT_HIERARCHY_ROLLUP_SQL = f"""WITH {CLAIMS_CTE}, e AS (
  SELECT registration, ANO, TRIMESTRE, amount,
         unnest(list_transform(range(3, greatest(length(CD_CONTA_CONTABIL), 3) + 1),
                               lambda n: substr(CD_CONTA_CONTABIL, 1, n))) AS prefix
  FROM claims
)
SELECT registration, ANO, TRIMESTRE, prefix, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS lines
FROM e GROUP BY ALL"""

BALANCE_MOVEMENT_SQL = f"""WITH {CLAIMS_CTE}
SELECT registration, CAST(year(d) AS INT) AS ANO, CAST(quarter(d) AS INT) AS TRIMESTRE,
       CAST(sum(opening) AS DECIMAL(28,2)) AS opening, CAST(sum(amount) AS DECIMAL(28,2)) AS closing,
       CAST(sum(amount) - sum(opening) AS DECIMAL(29,2)) AS movement
FROM parsed WHERE d IS NOT NULL AND registration IS NOT NULL GROUP BY ALL"""

EXACT_DISTINCT_FILERS_SQL = f"""WITH {CLAIMS_CTE}
SELECT ANO, TRIMESTRE, CAST(count(DISTINCT registration) AS DOUBLE) AS filers FROM claims GROUP BY ALL"""

CLAIMS_BY_ACCOUNT_YEAR_SQL = f"""WITH {CLAIMS_CTE}
SELECT CD_CONTA_CONTABIL, ANO, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS lines,
       count(DISTINCT registration) AS insurers
FROM claims GROUP BY ALL"""
