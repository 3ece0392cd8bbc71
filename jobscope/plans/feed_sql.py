"""Reference SQL (DuckDB dialect) for the feed jobs and streams, over a view ``posting_feed``."""

_EVENTS = "WITH e AS (SELECT DISTINCT * FROM posting_feed)\n"

_POSTING = "Title, Company, Location, Type, Level, YearsExp, Country, Skills"

FEED_DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM posting_feed"

UPSERT_CURRENT_POSTINGS_SQL = (
    _EVENTS
    + f"""
, last AS (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC, event_id DESC) AS rn
  FROM e WHERE op IN ('upsert', 'delete'))
SELECT posting_id, {_POSTING}, crawled_at AS updated_at FROM last WHERE rn = 1 AND op = 'upsert'
"""
)

POSTING_LIFETIMES_SQL = (
    _EVENTS
    + """
, u AS (
  SELECT posting_id, crawled_at, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at, event_id) AS rn FROM e WHERE op = 'upsert')
  WHERE rn = 1),
  c AS (
  SELECT u.posting_id, min(d.crawled_at) AS closed_at FROM u JOIN e d
    ON d.posting_id = u.posting_id AND d.op = 'delete'
   AND (d.crawled_at > u.crawled_at OR (d.crawled_at = u.crawled_at AND d.event_id > u.event_id))
  GROUP BY u.posting_id)
SELECT u.posting_id, u.crawled_at AS opened_at, c.closed_at,
       (epoch_us(c.closed_at) - epoch_us(u.crawled_at)) / 86400000000.0 AS open_days
FROM u LEFT JOIN c USING (posting_id)
"""
)

SKILL_TREND_WEEKLY_SQL = (
    _EVENTS
    + """
, f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at, event_id) AS rn FROM e WHERE op = 'upsert')
  WHERE rn = 1 AND Skills IS NOT NULL)
SELECT week_start, Skill, count(*) AS Count_of_skill FROM (
  SELECT CAST(date_trunc('week', timezone('UTC', crawled_at)) AS DATE) AS week_start,
         unnest(string_split(Skills, ',')) AS Skill FROM f)
GROUP BY ALL
"""
)

STREAM_UPSERT_CURRENT_POSTINGS_SQL = UPSERT_CURRENT_POSTINGS_SQL

STREAM_SKILL_COUNTS_SQL = (
    _EVENTS
    + """
SELECT Skill, count(*) AS Count_of_skill FROM (
  SELECT unnest(string_split(Skills, ',')) AS Skill FROM e WHERE op = 'upsert' AND Skills IS NOT NULL)
GROUP BY Skill
"""
)

STREAM_LIVE_POSTINGS_PER_COMPANY_SQL = (
    "WITH current AS ("
    + UPSERT_CURRENT_POSTINGS_SQL
    + ")\nSELECT Company, count(*) AS live_postings FROM current WHERE Company IS NOT NULL GROUP BY Company"
)

STREAM_DAILY_NEW_POSTINGS_SQL = (
    _EVENTS
    + """
SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*) AS new_postings FROM (
  SELECT posting_id, min(crawled_at) AS first_seen FROM e WHERE op = 'upsert' GROUP BY posting_id)
GROUP BY ALL
"""
)

STREAM_HOURLY_EVENT_COUNTS_SQL = (
    _EVENTS
    + """
SELECT date_trunc('hour', crawled_at) AS window_start, date_trunc('hour', crawled_at) + INTERVAL 1 HOUR AS window_end,
       op, count(DISTINCT event_id) AS events
FROM e GROUP BY ALL
"""
)

STREAM_LATE_EVENTS_SQL = (
    _EVENTS
    + """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_day, count(*) AS late_events,
       max(epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0 AS max_lateness_hours
FROM e WHERE epoch_us(ingested_at) - epoch_us(crawled_at) > 86400000000
GROUP BY ALL
"""
)

POSTING_COLUMN_CHANGES_SQL = (
    _EVENTS
    + """
, l AS (
  SELECT *, lag(Title) OVER w AS p_Title,
         lag(Company) OVER w AS p_Company,
         lag(Location) OVER w AS p_Location,
         lag(Type) OVER w AS p_Type,
         lag(Level) OVER w AS p_Level,
         lag(YearsExp) OVER w AS p_YearsExp,
         lag(Country) OVER w AS p_Country,
         lag(Skills) OVER w AS p_Skills,
         row_number() OVER w AS rn
  FROM e WHERE op = 'upsert'
  WINDOW w AS (PARTITION BY posting_id ORDER BY crawled_at, event_id))
SELECT column_name, compared, changed FROM (
  UNPIVOT (SELECT count(*) AS compared,
         count(*) FILTER (WHERE Title IS DISTINCT FROM p_Title) AS Title,
         count(*) FILTER (WHERE Company IS DISTINCT FROM p_Company) AS Company,
         count(*) FILTER (WHERE Location IS DISTINCT FROM p_Location) AS Location,
         count(*) FILTER (WHERE Type IS DISTINCT FROM p_Type) AS Type,
         count(*) FILTER (WHERE Level IS DISTINCT FROM p_Level) AS Level,
         count(*) FILTER (WHERE YearsExp IS DISTINCT FROM p_YearsExp) AS YearsExp,
         count(*) FILTER (WHERE Country IS DISTINCT FROM p_Country) AS Country,
         count(*) FILTER (WHERE Skills IS DISTINCT FROM p_Skills) AS Skills
       FROM l WHERE rn > 1)
  ON Title, Company, Location, Type, Level, YearsExp, Country, Skills INTO NAME column_name VALUE changed)
"""
)

COMPANY_WEEKLY_NEW_POSTINGS_SQL = (
    _EVENTS
    + """
, f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at, event_id) AS rn FROM e WHERE op = 'upsert')
  WHERE rn = 1 AND Company IS NOT NULL)
SELECT CAST(date_trunc('week', timezone('UTC', crawled_at)) AS DATE) AS week_start, Company, count(*) AS new_postings
FROM f GROUP BY ALL
"""
)

POSTING_HISTORY_SQL = (
    _EVENTS
    + f"""
, one AS (
  SELECT * FROM e WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY posting_id, crawled_at ORDER BY event_id DESC) = 1),
  before AS (
  SELECT *, row(op, {_POSTING}) IS DISTINCT FROM lag(row(op, {_POSTING})) OVER (PARTITION BY posting_id ORDER BY crawled_at) AS moved
  FROM one),
  bounds AS (
  SELECT *, lead(crawled_at) OVER (PARTITION BY posting_id ORDER BY crawled_at) AS valid_to FROM before WHERE moved)
SELECT posting_id, CAST(row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at) AS INTEGER) AS version,
       {_POSTING}, crawled_at AS valid_from, valid_to
FROM bounds WHERE op = 'upsert'
"""
)

OPEN_POSTINGS_PER_AREA_SQL = (
    _EVENTS
    + """
, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(crawled_at) AS DATE), CAST(max(crawled_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM posting_feed),
  spans AS (
  SELECT op, Location, CAST(crawled_at AS DATE) AS since,
         CAST(lead(crawled_at) OVER (PARTITION BY posting_id ORDER BY crawled_at, event_id) AS DATE) AS until
  FROM e WHERE op IN ('upsert', 'delete'))
SELECT day, Location, count(*) AS open_postings FROM days JOIN spans ON day >= since AND (until IS NULL OR day < until)
WHERE op = 'upsert' GROUP BY day, Location
"""
)
