"""Reference SQL (DuckDB dialect) for claim expense taken apart."""

from claimsight.plans.claims_over_time_sql import CLAIMS_PER_BENEFICIARY_SQL
from claimsight.plans.claims_sql import CLAIMS_CTE
from claimsight.plans.expenses_sql import registration

CLAIMS_BY_RESIDENCE_STATE_SQL = f"""WITH {CLAIMS_CTE}, p AS (
  SELECT {registration('REG_ANS')} AS registration, ANO, TRIMESTRE, UF, sum(BENEFICIARIOS)::BIGINT AS persons
  FROM (SELECT DISTINCT * FROM covered_persons) GROUP BY ALL HAVING sum(BENEFICIARIOS) > 0
), n AS (SELECT registration, ANO, TRIMESTRE, sum(persons) AS everywhere FROM p GROUP BY ALL), s AS (
  SELECT p.UF, q.ANO, q.TRIMESTRE, q.registration, q.total::DOUBLE * p.persons / n.everywhere AS part, p.persons
  FROM quarterly q JOIN n USING (registration, ANO, TRIMESTRE) JOIN p USING (registration, ANO, TRIMESTRE)
  UNION ALL
  SELECT NULL, ANO, TRIMESTRE, registration, total::DOUBLE, NULL
  FROM quarterly q ANTI JOIN n USING (registration, ANO, TRIMESTRE)
)
SELECT UF, ANO, TRIMESTRE, sum(part), count(DISTINCT registration), sum(persons)::BIGINT, sum(part) / sum(persons)
FROM s GROUP BY UF, ANO, TRIMESTRE"""

CLAIMS_WITHOUT_DOUBLE_COUNTING_SQL = f"""WITH {CLAIMS_CTE}, codes AS (
  SELECT DISTINCT registration, ANO, TRIMESTRE, CD_CONTA_CONTABIL AS code FROM claims
), l AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM codes p WHERE p.registration = c.registration AND p.ANO = c.ANO AND p.TRIMESTRE = c.TRIMESTRE
      AND length(p.code) < length(c.CD_CONTA_CONTABIL) AND starts_with(c.CD_CONTA_CONTABIL, p.code)) AS inner_line
  FROM claims c
), s AS (
  SELECT registration, ANO, TRIMESTRE, sum(amount) AS total, coalesce(sum(amount) FILTER (WHERE inner_line), 0) AS nested,
         coalesce(sum(opening) FILTER (WHERE NOT inner_line), 0) AS carried
  FROM l GROUP BY registration, ANO, TRIMESTRE
)
SELECT *, total - nested - carried FROM s"""

CLAIMS_CHANGE_DRIVERS_SQL = f"""WITH b(registration, ANO, TRIMESTRE, total, persons, per_person) AS ({CLAIMS_PER_BENEFICIARY_SQL}), y AS (
  SELECT registration, ANO, sum(total) AS c, avg(persons) FILTER (WHERE persons > 0) AS p FROM b GROUP BY ALL
), n AS (
  SELECT ANO FROM (SELECT DISTINCT ANO FROM y) WHERE ANO - 1 IN (SELECT ANO FROM y)
), k AS (
  SELECT n.ANO, r.registration, o.c AS c0, w.c AS c1, o.p AS p0, w.p AS p1
  FROM n CROSS JOIN (SELECT DISTINCT registration FROM y) r
  LEFT JOIN y o ON o.registration = r.registration AND o.ANO = n.ANO - 1
  LEFT JOIN y w ON w.registration = r.registration AND w.ANO = n.ANO
  WHERE o.c IS NOT NULL OR w.c IS NOT NULL
), m AS (
  SELECT i.Modalidade, k.* FROM k LEFT JOIN insurers i ON {registration('i.REGISTRO_OPERADORA')} = k.registration
)
SELECT Modalidade, ANO, coalesce(sum(c0), 0), coalesce(sum(c1), 0), coalesce(sum(c1), 0) - coalesce(sum(c0), 0),
       coalesce(sum(c1) FILTER (WHERE c0 IS NULL), 0), coalesce(-sum(c0) FILTER (WHERE c1 IS NULL), 0),
       coalesce(sum((p1 - p0) * c0::DOUBLE / p0), 0), coalesce(sum(c1::DOUBLE - p1 * c0::DOUBLE / p0), 0),
       coalesce(sum(c1 - c0) FILTER (WHERE p0 IS NULL OR p1 IS NULL), 0)
FROM m GROUP BY Modalidade, ANO"""
