"""Reference SQL (DuckDB dialect) for archive jobs that need no ZIP reading."""

ARCHIVE_PUBLICATION_DELAYS_SQL = r"""
WITH a AS (
  SELECT url, archive, min(modified) AS first_published, max(modified) AS last_published, count(*) AS versions,
         CASE WHEN regexp_full_match(archive, '[1-4]T[0-9]{4}\.zip') THEN CAST(substr(archive, 3, 4) AS INT) END AS ano,
         CASE WHEN regexp_full_match(archive, '[1-4]T[0-9]{4}\.zip') THEN CAST(substr(archive, 1, 1) AS INT) END
           AS trimestre
  FROM ledger_archives GROUP BY url, archive
)
SELECT url, archive, ano, trimestre, first_published, last_published, versions,
       CAST(datediff('day', last_day(make_date(ano, trimestre * 3, 1)), CAST(first_published AS DATE)) AS INT)
         AS delay_days
FROM a"""
