"""Reference SQL (DuckDB dialect) stating what the expense chain returns.

Each constant reads the input tables as views under their own names.  The
tests run them in DuckDB and compare with the Spark jobs.
"""

# Statement date in either accepted layout, NULL when unreadable.
STATEMENT_DATE = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
          THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"""

# Locale amount: drop '.', ',' becomes the point, rounded to cents.
LOCALE_AMOUNT = ("CAST(round(TRY_CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(38,10)), 2)"
                 " AS DECIMAL(18,2))")

# Registration: all digits after trimming blanks, as an integer.
REGISTRATION = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END")


def statement_date(c: str) -> str:
    return STATEMENT_DATE.format(c=c)


def locale_amount(c: str) -> str:
    return LOCALE_AMOUNT.format(c=c)


def registration(c: str) -> str:
    return REGISTRATION.format(c=c)


CONSOLIDATE_EXPENSES_SQL = f"""
WITH cur AS (
  SELECT l.* FROM ledger_lines l
  JOIN (SELECT archive, max(archive_modified) AS m FROM ledger_lines GROUP BY archive) v
    ON l.archive = v.archive AND l.archive_modified = v.m
  WHERE starts_with(l.CD_CONTA_CONTABIL, '411')
), typed AS (
  SELECT archive_modified, line_no, member, archive,
         {registration('REG_ANS')} AS reg,
         {statement_date('DATA')} AS d,
         {locale_amount('VL_SALDO_FINAL')} AS amount
  FROM cur
), kept AS (
  SELECT t.*, i.CNPJ, i.Razao_Social
  FROM typed t LEFT JOIN insurers i ON t.reg = {registration('i.REGISTRO_OPERADORA')}
  WHERE t.amount > 0
), names AS (
  SELECT CNPJ, arg_max(Razao_Social, (archive_modified, line_no, member, archive)) AS RazaoSocial
  FROM kept WHERE CNPJ IS NOT NULL AND Razao_Social IS NOT NULL GROUP BY CNPJ
)
SELECT DISTINCT k.CNPJ, n.RazaoSocial, CAST(year(k.d) AS INT) AS ANO,
       CAST(quarter(k.d) AS VARCHAR) || 'T' AS TRIMESTRE, k.amount AS ValorDespesas
FROM kept k LEFT JOIN names n ON k.CNPJ = n.CNPJ
"""

# Tax-id repair: a number gives its integer part, other text loses . - /;
# then left-padded to 14 without cutting.
NORMALIZE_TAX_ID = """(CASE WHEN length(coalesce(
      CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
           THEN CAST(TRY_CAST(regexp_extract({c}, '^([+-]?)', 1) || '0' || regexp_extract({c}, '^[+-]?([0-9]*)', 1)
                     AS DECIMAL(38,0)) AS VARCHAR)
           WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+')
           THEN CAST(trunc(TRY_CAST({c} AS DECIMAL(38,10))) AS DECIMAL(38,0))::VARCHAR END,
      replace(replace(replace({c}, '.', ''), '-', ''), '/', ''))) < 14
  THEN lpad(coalesce(
      CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
           THEN CAST(TRY_CAST(regexp_extract({c}, '^([+-]?)', 1) || '0' || regexp_extract({c}, '^[+-]?([0-9]*)', 1)
                     AS DECIMAL(38,0)) AS VARCHAR)
           WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+')
           THEN CAST(trunc(TRY_CAST({c} AS DECIMAL(38,10))) AS DECIMAL(38,0))::VARCHAR END,
      replace(replace(replace({c}, '.', ''), '-', ''), '/', '')), 14, '0')
  ELSE coalesce(
      CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
           THEN CAST(TRY_CAST(regexp_extract({c}, '^([+-]?)', 1) || '0' || regexp_extract({c}, '^[+-]?([0-9]*)', 1)
                     AS DECIMAL(38,0)) AS VARCHAR)
           WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+')
           THEN CAST(trunc(TRY_CAST({c} AS DECIMAL(38,10))) AS DECIMAL(38,0))::VARCHAR END,
      replace(replace(replace({c}, '.', ''), '-', ''), '/', '')) END)"""


def normalize_tax_id(c: str) -> str:
    return NORMALIZE_TAX_ID.format(c=c)


def _check(z: str, weights: list[int]) -> str:
    total = " + ".join(f"(ascii(substr({z}, {i}, 1)) - 48) * {w}" for i, w in enumerate(weights, start=1))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def digits_hold(z: str) -> str:
    first = _check(z, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    second = _check(z, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return (f"(ascii(substr({z}, 13, 1)) - 48 = {first} AND ascii(substr({z}, 14, 1)) - 48 = {second})")


def tax_id_valid(z: str) -> str:
    return f"(regexp_full_match({z}, '[0-9]{{14}}') AND {z} <> '00000000000000' AND {digits_hold(z)})"


def validated_from(source: str) -> str:
    """Validated rows of a relation with the five consolidated columns."""
    return f"""
SELECT DISTINCT * FROM (
  SELECT n AS CNPJ, RazaoSocial,
         CASE WHEN a = floor(a) THEN TRY_CAST(a AS INT) END AS ANO,
         CAST(TRIMESTRE AS VARCHAR) AS TRIMESTRE, v AS ValorDespesas
  FROM (
    SELECT {normalize_tax_id('CAST(CNPJ AS VARCHAR)')} AS n, RazaoSocial,
           TRY_CAST(CAST(ANO AS VARCHAR) AS DECIMAL(38,6)) AS a, TRIMESTRE,
           CAST(round(TRY_CAST(CAST(ValorDespesas AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS v
    FROM {source}
  ) WHERE {tax_id_valid('n')} AND v > 0 AND RazaoSocial IS NOT NULL
)"""


VALIDATE_EXPENSES_SQL = validated_from("expense_extracts")


def report_from(validated: str) -> str:
    """Ranked report over a validated relation."""
    return f"""
WITH e AS (
  SELECT v.*, i.UF FROM ({validated}) v JOIN insurers i ON v.CNPJ = i.CNPJ WHERE i.UF IS NOT NULL
), s AS (
  SELECT UF, RazaoSocial, CAST(sum(ValorDespesas) AS DECIMAL(28,2)) AS Total_Despesas,
         round_even(CAST(sum(ValorDespesas) * 10000 AS DOUBLE) / count(ValorDespesas), 0) / 10000.0
           AS Media_Despesas,
         coalesce(round_even(stddev_samp(CAST(ValorDespesas AS DOUBLE)) * 10000.0, 0) / 10000.0, 0.0)
           AS Desvio_Padrao
  FROM e GROUP BY UF, RazaoSocial
)
SELECT *, CAST(row_number() OVER (ORDER BY Total_Despesas DESC, UF, RazaoSocial) AS INT) AS rank FROM s
"""


EXPENSE_REPORT_SQL = report_from(VALIDATE_EXPENSES_SQL)
INSURER_EXPENSE_RANKING_SQL = report_from(validated_from(f"({CONSOLIDATE_EXPENSES_SQL})"))

CANONICAL_INSURER_NAMES_SQL = f"""
WITH cur AS (
  SELECT l.* FROM ledger_lines l
  JOIN (SELECT archive, max(archive_modified) AS m FROM ledger_lines GROUP BY archive) v
    ON l.archive = v.archive AND l.archive_modified = v.m
  WHERE starts_with(l.CD_CONTA_CONTABIL, '411')
), kept AS (
  SELECT c.*, i.CNPJ, i.Razao_Social
  FROM cur c JOIN insurers i ON {registration('c.REG_ANS')} = {registration('i.REGISTRO_OPERADORA')}
  WHERE {locale_amount('c.VL_SALDO_FINAL')} > 0 AND i.CNPJ IS NOT NULL
)
SELECT CNPJ, arg_max(Razao_Social, (archive_modified, line_no, member, archive))
         FILTER (WHERE Razao_Social IS NOT NULL) AS RazaoSocial,
       count(*) AS lines
FROM kept GROUP BY CNPJ
"""

ADD_EMPTY_ENRICHMENT_COLUMNS_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS Data_Registro_ANS, CAST(NULL AS VARCHAR) AS Modalidade,
       CAST(NULL AS VARCHAR) AS UF
FROM ({VALIDATE_EXPENSES_SQL})
"""

WRITE_FIXED_DECIMALS_CSV_SQL = f"""
SELECT UF, RazaoSocial, Total_Despesas,
       CAST(round_even(CAST(Media_Despesas AS DECIMAL(28,4)), 2) AS DECIMAL(28,2)) AS Media_Despesas,
       CAST(round_even(CAST(Desvio_Padrao AS DECIMAL(28,4)), 2) AS DECIMAL(28,2)) AS Desvio_Padrao
FROM ({EXPENSE_REPORT_SQL})"""

WRITE_ZIPPED_CSV_SQL = CONSOLIDATE_EXPENSES_SQL
