"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states directly.

Each constant reads the input tables as views named after them and gives the same rows as the
Spark query of the same name; the tests compare the two.
"""

SEED_CATALOG_SQL = """
SELECT DISTINCT shop, seed_pos, seed_url, product_type, page_suffix FROM shop_seeds
"""

PAGE_FANOUT_SQL = """
SELECT s.shop, s.seed_pos, n.page_no,
       CASE WHEN n.page_no = 1 THEN s.seed_url
            ELSE s.seed_url || replace(s.page_suffix, '{n}', CAST(n.page_no AS VARCHAR)) END AS url
FROM (SELECT DISTINCT * FROM shop_seeds) s
CROSS JOIN (SELECT range AS page_no FROM range(1, 100)) n
"""

CAPTURE_SCAN_SQL = """
SELECT DISTINCT capture_id, run_id, shop, url, status, location, fetched_at,
       CAST(length(html) AS INTEGER) AS html_chars
FROM (SELECT DISTINCT * FROM page_captures)
"""

CAPTURE_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_captures),
ok AS (
  SELECT run_id, url, capture_id, fetched_at,
         row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM d WHERE status = 200
),
att AS (SELECT run_id, url, CAST(count(*) AS INTEGER) AS attempts FROM d GROUP BY run_id, url)
SELECT ok.run_id, ok.url, ok.capture_id, ok.fetched_at, att.attempts
FROM ok JOIN att USING (run_id, url) WHERE ok.rn = 1
"""

RUN_OPEN_SQL = """
SELECT run_id, min(started_at) AS started_at, MAP {}::MAP(VARCHAR, BOOLEAN) AS statuses
FROM crawl_manifests GROUP BY run_id
"""

STATUS_FILTER_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_captures),
fan AS (
  SELECT s.shop, s.seed_url || replace(s.page_suffix, '{n}', CAST(n.page_no AS VARCHAR)) AS url
  FROM shop_seeds s CROSS JOIN (SELECT range AS page_no FROM range(2, 100)) n
)
SELECT capture_id, run_id, shop, url, status, fetched_at FROM d
WHERE status BETWEEN 200 AND 299
   OR (shop = 'zulo' AND status IN (301, 302) AND (shop, url) IN (SELECT shop, url FROM fan))
"""

ROBOTS_FILTER_SQL = """
WITH fan AS (
  SELECT s.shop, s.seed_pos, n.page_no,
         CASE WHEN n.page_no = 1 THEN s.seed_url
              ELSE s.seed_url || replace(s.page_suffix, '{n}', CAST(n.page_no AS VARCHAR)) END AS url
  FROM (SELECT DISTINCT * FROM shop_seeds) s
  CROSS JOIN (SELECT range AS page_no FROM range(1, 100)) n
),
u AS (
  SELECT *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)) AS host,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)', 1) AS path_query
  FROM fan
),
r AS (SELECT DISTINCT lower(host) AS host, prefix, allow FROM robots_rules),
best AS (
  SELECT u.shop, u.seed_pos, u.page_no,
         arg_max(r.allow, length(r.prefix) * 2 + CAST(r.allow AS INTEGER)) AS allow
  FROM u JOIN r ON u.host = r.host
   AND regexp_full_match(
         u.path_query,
         '^' || array_to_string(list_transform(string_split(r.prefix, '*'),
                lambda p: regexp_escape(p)), '.*') || '.*')
  GROUP BY ALL
)
SELECT u.shop, u.seed_pos, u.page_no, u.url
FROM u LEFT JOIN best USING (shop, seed_pos, page_no)
WHERE best.allow IS NULL OR best.allow
"""

# Listing URLs of every seed (pages 1 to 99) and the runs that have a captured seed page.
_FANOUT_AND_RUNS = """
fan AS (
  SELECT s.shop, s.seed_pos, s.seed_url, s.product_type, n.page_no,
         CASE WHEN n.page_no = 1 THEN s.seed_url
              ELSE s.seed_url || replace(s.page_suffix, '{n}', CAST(n.page_no AS VARCHAR)) END AS url
  FROM (SELECT DISTINCT * FROM shop_seeds) s
  CROSS JOIN (SELECT range AS page_no FROM range(1, 100)) n
),
ok AS (SELECT DISTINCT run_id, shop, url FROM page_captures WHERE status = 200),
runs AS (
  SELECT DISTINCT ok.run_id FROM ok JOIN fan ON ok.shop = fan.shop AND ok.url = fan.url AND fan.page_no = 1
)
"""

TYPE_LOOKUP_SQL = "WITH " + _FANOUT_AND_RUNS + """
SELECT ok.run_id, fan.url, fan.shop,
       coalesce(fan.product_type, CASE WHEN fan.shop = 'zulo' THEN 'otros' END) AS product_type
FROM ok JOIN fan ON ok.shop = fan.shop AND ok.url = fan.url
WHERE ok.run_id IN (SELECT run_id FROM runs)
"""

HEADER_ONCE_SQL = "WITH " + _FANOUT_AND_RUNS + """
SELECT ok.run_id, fan.shop, CAST(min(fan.seed_pos) AS INTEGER) AS seed_pos
FROM ok JOIN fan ON ok.shop = fan.shop AND ok.url = fan.url AND fan.page_no = 1
GROUP BY ok.run_id, fan.shop
"""
