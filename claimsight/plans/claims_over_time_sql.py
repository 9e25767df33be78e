"""Reference SQL (DuckDB dialect) for claims set against what was true at the time."""

from claimsight.plans.claims_sql import CLAIMS_CTE, CURRENT_LINES_CTE
from claimsight.plans.expenses_sql import locale_amount, registration, statement_date
from claimsight.plans.registry_sql import INSURER_DIMENSION_HISTORY_SQL

_HISTORY = f"""h AS (
  SELECT {registration('REGISTRO_OPERADORA')} AS registration, * FROM ({INSURER_DIMENSION_HISTORY_SQL})
)"""


def _state_on(day: str, registration: str) -> str:
    """The version of ``h`` valid on ``day``, as a struct."""
    return f"""(SELECT h FROM h WHERE h.registration = {registration} AND valid_from <= {day}
      AND (valid_to > {day} OR valid_to IS NULL) ORDER BY valid_from DESC, REGISTRO_OPERADORA LIMIT 1)"""


CLAIMS_WITH_REGISTRY_AT_TIME_SQL = f"""WITH {CLAIMS_CTE}, {_HISTORY}, q AS (
  SELECT *, last_day(make_date(ANO, TRIMESTRE * 3, 1)) AS day FROM quarterly
), s AS (SELECT q.*, {_state_on('q.day', 'q.registration')} AS v FROM q)
SELECT registration, ANO, TRIMESTRE, total, v.Razao_Social, v.Modalidade, v.UF, v.situacao FROM s"""

FILING_COMPLIANCE_SQL = f"""WITH {CURRENT_LINES_CTE}, {_HISTORY}, f AS (
  SELECT {registration('REG_ANS')} AS registration, year(d)::INT AS ANO, quarter(d)::INT AS TRIMESTRE, count(*) AS lines
  FROM (SELECT DISTINCT archive, archive_modified, member, line_no, REG_ANS, {statement_date('DATA')} AS d FROM cur)
  WHERE d IS NOT NULL AND {registration('REG_ANS')} IS NOT NULL GROUP BY ALL
), k AS (
  SELECT registration, ANO, TRIMESTRE FROM f
  UNION SELECT h.registration, q.ANO, q.TRIMESTRE FROM h, (SELECT DISTINCT ANO, TRIMESTRE FROM f) q WHERE h.registration IS NOT NULL
), d AS (
  SELECT *, make_date(ANO, TRIMESTRE * 3 - 2, 1) AS first, last_day(make_date(ANO, TRIMESTRE * 3, 1)) AS last FROM k
), s AS (
  SELECT d.*, {_state_on('d.first', 'd.registration')} AS a, {_state_on('d.last', 'd.registration')} AS z FROM d
), found AS (
  SELECT s.registration, s.ANO, s.TRIMESTRE, coalesce(f.lines, 0) AS lines, z.situacao AS situacao,
         CASE WHEN f.lines IS NULL THEN CASE WHEN a.situacao = 'ATIVA' AND z.situacao = 'ATIVA' THEN 'not_filed' END
              WHEN a IS NULL AND z IS NULL THEN 'unlisted'
              WHEN coalesce(a.situacao, '') <> 'ATIVA' AND coalesce(z.situacao, '') <> 'ATIVA' THEN 'inactive' END AS finding
  FROM s LEFT JOIN f USING (registration, ANO, TRIMESTRE)
)
SELECT registration, ANO, TRIMESTRE, finding, lines, situacao FROM found WHERE finding IS NOT NULL"""

CLAIMS_PER_BENEFICIARY_SQL = f"""WITH {CLAIMS_CTE}, p AS (
  SELECT {registration('REG_ANS')} AS registration, ANO, TRIMESTRE, sum(BENEFICIARIOS)::BIGINT AS persons
  FROM (SELECT DISTINCT * FROM covered_persons) GROUP BY ALL
)
SELECT q.registration, q.ANO, q.TRIMESTRE, total, persons, CASE WHEN persons > 0 THEN total::DOUBLE / persons END
FROM quarterly q LEFT JOIN p USING (registration, ANO, TRIMESTRE)"""

INSURER_OPERATING_RATIOS_SQL = f"""WITH {CURRENT_LINES_CTE}, l AS (
  SELECT {registration('REG_ANS')} AS registration, {statement_date('DATA')} AS d, {locale_amount('VL_SALDO_FINAL')} AS amount,
         CASE WHEN CD_CONTA_CONTABIL LIKE '311%' THEN 'r' WHEN CD_CONTA_CONTABIL LIKE '411%' THEN 'c'
              WHEN CD_CONTA_CONTABIL LIKE '43%' THEN 's' WHEN CD_CONTA_CONTABIL LIKE '46%' THEN 'a' END AS kind
  FROM cur
), s AS (
  SELECT registration, year(d)::INT AS ANO, quarter(d)::INT AS TRIMESTRE,
         coalesce(sum(amount) FILTER (WHERE kind = 'r'), 0) AS revenue, coalesce(sum(amount) FILTER (WHERE kind = 'c'), 0) AS claims,
         coalesce(sum(amount) FILTER (WHERE kind = 's'), 0) AS selling,
         coalesce(sum(amount) FILTER (WHERE kind = 'a'), 0) AS administration
  FROM l WHERE kind IS NOT NULL AND amount > 0 AND d IS NOT NULL AND registration IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN revenue <> 0 THEN claims::DOUBLE / revenue::DOUBLE END,
       CASE WHEN revenue <> 0 THEN (claims + selling + administration)::DOUBLE / revenue::DOUBLE END
FROM s"""

UNREPORTED_CLAIMS_ESTIMATE_SQL = f"""WITH {CLAIMS_CTE}, l AS (
  SELECT ANO * 4 + TRIMESTRE - 1 AS i, amount,
         regexp_extract(archive, '^([1-4])T([0-9]{{4}})\\.zip$', 2)::INT * 4
           + regexp_extract(archive, '^([1-4])T([0-9]{{4}})\\.zip$', 1)::INT - 1 AS a
  FROM claims WHERE regexp_full_match(archive, '[1-4]T[0-9]{{4}}\\.zip')
), k AS (SELECT i, a - i AS d, amount FROM l WHERE a >= i), n AS (SELECT max(i + d) AS n FROM k), c AS (
  SELECT q.i, g.d, (SELECT coalesce(sum(amount), 0) FROM k WHERE k.i = q.i AND k.d <= g.d) AS c, n.n - q.i AS age
  FROM (SELECT DISTINCT i FROM k) q, n, range(0, 200) g(d) WHERE g.d <= n.n - q.i
), f AS (
  SELECT x.d, CASE WHEN sum(x.c) > 0 THEN sum(y.c)::DOUBLE / sum(x.c)::DOUBLE ELSE 1 END AS f
  FROM c x JOIN c y ON y.i = x.i AND y.d = x.d + 1 GROUP BY x.d
), u AS (
  SELECT i, age, c, c::DOUBLE * coalesce((SELECT product(f) FROM f WHERE f.d >= age), 1) AS ultimate FROM c WHERE d = age
)
SELECT (i // 4)::INT, (i % 4 + 1)::INT, age::INT, c, ultimate, ultimate - c::DOUBLE FROM u"""
