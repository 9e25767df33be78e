"""Reference SQL (DuckDB dialect) for source discovery."""

_LINKS_OF = r"""(
  SELECT url, fetched_at, CAST(generate_subscripts(v, 1) - 1 AS INT) AS pos, unnest(v) AS raw FROM (
    SELECT url, fetched_at, regexp_extract_all(
      regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'),
      '(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS v
    FROM (SELECT DISTINCT ON (url, fetched_at) * FROM {pages} WHERE status = 200)
  )
)"""

_CLEAN = r"""replace(replace(replace(replace(replace(
  CASE WHEN length(raw) >= 2 AND ((starts_with(raw, '"') AND ends_with(raw, '"'))
                                  OR (starts_with(raw, '''') AND ends_with(raw, '''')))
       THEN substr(raw, 2, length(raw) - 2) ELSE raw END,
  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')"""

EXTRACT_LINKS_SQL = f"SELECT url, fetched_at, pos, {_CLEAN} AS href FROM {_LINKS_OF.format(pages='listing_pages')}"

_LATEST_PAGES = """(SELECT p.* FROM listing_pages p JOIN (
   SELECT url, max(fetched_at) AS f FROM listing_pages WHERE status = 200 GROUP BY url) m
   ON p.url = m.url AND p.fetched_at = m.f)"""

LATEST_LINKS_CTE = (f"links AS (SELECT url, fetched_at, pos, {_CLEAN} AS href "
                    f"FROM {_LINKS_OF.format(pages=_LATEST_PAGES)})")

FIND_DATASET_LINK_SQL = f"""WITH {LATEST_LINKS_CTE}
SELECT url, arg_min(href, pos) AS href, url || arg_min(href, pos) AS dataset_url
FROM links WHERE contains(href, 'demonstracoes_contabeis') GROUP BY url"""

LATEST_YEAR_LINK_SQL = f"""WITH {LATEST_LINKS_CTE}
SELECT url, max(CAST(substr(href, 1, 4) AS INT)) AS year,
       url || CAST(max(CAST(substr(href, 1, 4) AS INT)) AS VARCHAR) || '/' AS year_url
FROM links WHERE regexp_matches(href, '^(19|20)[0-9]{{2}}') GROUP BY url"""

SELECT_ARCHIVES_SQL = f"""WITH {LATEST_LINKS_CTE}
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY pos) AS INT) AS rank, href, url || href AS archive_url
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY pos) AS k FROM links WHERE ends_with(href, '.zip'))
WHERE k <= 3"""

SELECT_NEWEST_ARCHIVES_SQL = f"""WITH {LATEST_LINKS_CTE}
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY pos) AS INT) AS rank, href, url || href AS archive_url
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY pos DESC) AS k FROM links
      WHERE ends_with(href, '.zip'))
WHERE k <= 3"""

ARCHIVE_LINK_CATALOG_SQL = f"""WITH {LATEST_LINKS_CTE}
SELECT url, href, url || href AS archive_url,
       CASE WHEN regexp_full_match(href, '[1-4]T[0-9]{{4}}\\.zip') THEN CAST(substr(href, 3, 4) AS INT) END AS ano,
       CASE WHEN regexp_full_match(href, '[1-4]T[0-9]{{4}}\\.zip') THEN CAST(substr(href, 1, 1) AS INT) END
         AS trimestre,
       count(*) AS links
FROM links WHERE ends_with(href, '.zip') GROUP BY url, href"""

ARCHIVE_LINK_GAPS_SQL = f"""WITH {LATEST_LINKS_CTE},
l AS (SELECT DISTINCT url || href AS u FROM links WHERE ends_with(href, '.zip')),
s AS (SELECT DISTINCT url AS u FROM ledger_archives)
SELECT coalesce(l.u, s.u) AS archive_url, l.u IS NOT NULL AS linked, s.u IS NOT NULL AS stored
FROM l FULL OUTER JOIN s ON l.u = s.u WHERE l.u IS NULL OR s.u IS NULL"""
