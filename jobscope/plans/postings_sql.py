"""Reference SQL (DuckDB dialect) for the postings jobs, over a view ``postings``.

Each constant states, in plain SQL, what the job of the same name in
``jobscope.plans.postings`` returns; the tests run both and compare. Strings
compare byte-wise in both engines, which is code-point order.
"""

_CLEANED = """
WITH jobs AS (
  SELECT DISTINCT * FROM postings
  WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
    AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
)
"""

_TOKENS = """
, tokens AS (SELECT *, unnest(string_split(Skills, ',')) AS Skill FROM jobs)
"""

# Minimum years: '+' rule, then '-' rule, else 0; the taken text must be an integer.
_YEARS_MIN = """
CASE WHEN YearsExp LIKE '%+%'
       THEN TRY_CAST(NULLIF(regexp_extract(split_part(YearsExp, '+ ', 1), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)
     WHEN YearsExp LIKE '%-%'
       THEN TRY_CAST(NULLIF(regexp_extract(split_part(YearsExp, '-', 1), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)
     ELSE 0 END
"""

_YEARS_MAX = """
CASE WHEN YearsExp NOT LIKE '%+%' AND YearsExp LIKE '%-%'
       THEN TRY_CAST(NULLIF(regexp_extract(regexp_extract(YearsExp, '^[^-]*-([^ ]*)', 1), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)
     END
"""

_COLS = "Title, Company, Location, Type, Level, YearsExp, Country, Skills"

ROW_COUNT_SQL = "SELECT count(*) AS total_records FROM postings"

SCHEMA_SUMMARY_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'postings'
"""

DUPLICATE_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS BIGINT) AS duplicates
"""

CLEAN_SUMMARY_SQL = (
    _CLEANED
    + """
SELECT CAST((SELECT count(*) FROM postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS BIGINT) AS duplicates,
       (SELECT count(*) FROM jobs) AS clean_records
"""
)

STRUCTURE_AND_SUMMARY_SQL = (
    _CLEANED
    + """
SELECT s.*, c.* FROM (
  SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
         is_nullable = 'YES' AS nullable
  FROM information_schema.columns WHERE table_name = 'postings') s,
 (SELECT CAST((SELECT count(*) FROM postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS BIGINT) AS duplicates,
         (SELECT count(*) FROM jobs) AS clean_records) c
"""
)

NULL_COUNTS_PER_COLUMN_SQL = """
SELECT column_name, null_count, (SELECT count(*) FROM postings) AS total_records FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE Title IS NULL) AS Title, count(*) FILTER (WHERE Company IS NULL) AS Company,
                  count(*) FILTER (WHERE Location IS NULL) AS Location, count(*) FILTER (WHERE Type IS NULL) AS Type,
                  count(*) FILTER (WHERE Level IS NULL) AS Level, count(*) FILTER (WHERE YearsExp IS NULL) AS YearsExp,
                  count(*) FILTER (WHERE Country IS NULL) AS Country, count(*) FILTER (WHERE Skills IS NULL) AS Skills
           FROM postings)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

DUPLICATE_GROUPS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM postings GROUP BY ALL HAVING count(*) > 1"

PROJECT_COLUMNS_SQL = "SELECT Title AS title, Company AS company, Location AS location FROM postings"

DROP_NULLS_SQL = """
SELECT * FROM postings
WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
  AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
"""

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM postings"

CLEAN_SQL = _CLEANED + "SELECT * FROM jobs"


def _ranking(key: str, count_name: str, select: str) -> str:
    return (
        _CLEANED
        + f"""
SELECT {select} FROM (
  SELECT {key}, count(*) AS {count_name},
         CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank
  FROM jobs GROUP BY {key})
"""
    )


JOBS_PER_COMPANY_SQL = _ranking("Company", "Jobs_per_company", "Jobs_per_company, Company, rank")
JOBS_PER_TITLE_SQL = _ranking("Title", "number_of_jobs", "number_of_jobs, Title, rank")
JOBS_PER_LOCATION_SQL = _ranking("Location", "most_famous_locations", "most_famous_locations, Location, rank")
JOBS_PER_LEVEL_SQL = _ranking("Level", "postings", "Level, postings, rank")
JOBS_PER_COUNTRY_SQL = _ranking("Country", "postings", "Country, postings, rank")
SORT_BY_COUNT_SQL = _ranking("Type", "n", "Type, n, rank")

COMPANY_TITLE_COUNTS_SQL = _CLEANED + "SELECT Company, Title, count(*) AS postings FROM jobs GROUP BY ALL"


def _top(key: str, count_name: str, k: int) -> str:
    return (
        _CLEANED
        + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank, {key}, count(*) AS {count_name}
  FROM jobs GROUP BY {key}) WHERE rank <= {k}
"""
    )


TOP_TITLES_SQL = _top("Title", "number_of_jobs", 10)
TOP_LOCATIONS_SQL = _top("Location", "most_famous_locations", 10)

TOP_COMPANY_SHARE_SQL = (
    _CLEANED
    + """
, top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Company) AS INTEGER) AS rank, Company, count(*) AS Jobs_per_company
    FROM jobs GROUP BY Company) WHERE rank <= 10)
SELECT rank, Company, Jobs_per_company, 100.0 * Jobs_per_company / sum(Jobs_per_company) OVER () AS share_pct FROM top
"""
)

LOCATION_SHARE_SQL = (
    _CLEANED
    + """
SELECT Location, count(*) AS postings, 100.0 * count(*) / (SELECT count(*) FROM jobs) AS share_pct
FROM jobs GROUP BY Location
"""
)

SPLIT_SKILLS_SQL = _CLEANED + f"SELECT {_COLS}, string_split(Skills, ',') AS skill_list FROM jobs"

EXPLODE_SKILLS_SQL = _CLEANED + _TOKENS + "SELECT Skill FROM tokens"

SKILL_COUNTS_SQL = (
    _CLEANED
    + _TOKENS
    + """
SELECT count(*) AS Count_of_skill, Skill,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Skill) AS INTEGER) AS rank
FROM tokens GROUP BY Skill
"""
)

SKILL_COUNTS_NORMALIZED_SQL = (
    _CLEANED
    + _TOKENS
    + """
, normalized AS (
  SELECT lower(regexp_replace(Skill, '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g')) AS Skill FROM tokens
)
SELECT count(*) AS Count_of_skill, Skill,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Skill) AS INTEGER) AS rank
FROM normalized WHERE Skill <> '' GROUP BY Skill
"""
)

SKILLS_PER_LOCATION_SQL = _CLEANED + _TOKENS + "SELECT Location, Skill, count(*) AS Count_of_skill FROM tokens GROUP BY ALL"
SKILLS_PER_LEVEL_SQL = _CLEANED + _TOKENS + "SELECT Level, Skill, count(*) AS Count_of_skill FROM tokens GROUP BY ALL"

TOP_SKILLS_PER_COMPANY_SQL = (
    _CLEANED
    + _TOKENS
    + """
SELECT Company, rank, Skill, Count_of_skill FROM (
  SELECT Company, Skill, count(*) AS Count_of_skill,
         CAST(row_number() OVER (PARTITION BY Company ORDER BY count(*) DESC, Skill) AS INTEGER) AS rank
  FROM tokens GROUP BY Company, Skill) WHERE rank <= 5
"""
)

SKILL_PAIR_COUNTS_SQL = (
    _CLEANED
    + """
, sets AS (SELECT row_number() OVER () AS id, list_distinct(string_split(Skills, ',')) AS s FROM jobs),
  items AS (SELECT DISTINCT id, unnest(s) AS t FROM sets)
SELECT a.t AS skill_a, b.t AS skill_b, count(*) AS postings
FROM items a JOIN items b ON a.id = b.id AND a.t < b.t
GROUP BY ALL
"""
)

YEARS_EXP_MIN_SQL = _CLEANED + f"SELECT *, {_YEARS_MIN} AS YearsExpNumeric FROM jobs"

YEARS_EXP_MIN_MAX_SQL = _CLEANED + f"SELECT *, {_YEARS_MIN} AS YearsExpNumeric, {_YEARS_MAX} AS YearsExpMax FROM jobs"

YEARS_EXP_DISTRIBUTION_SQL = (
    _CLEANED + f"SELECT YearsExpNumeric, count(*) AS postings FROM (SELECT {_YEARS_MIN} AS YearsExpNumeric FROM jobs) GROUP BY ALL"
)

YEARS_EXP_BY_LEVEL_SQL = (
    _CLEANED
    + f"""
SELECT Level, count(*) AS postings, count(y) AS parsed, min(y) AS min_years, max(y) AS max_years, avg(y) AS avg_years
FROM (SELECT Level, {_YEARS_MIN} AS y FROM jobs) GROUP BY Level
"""
)

YEARS_EXP_PARSE_FAILURES_SQL = (
    _CLEANED
    + f"""
SELECT YearsExp, count(*) AS failures FROM (SELECT YearsExp, {_YEARS_MIN} AS y FROM jobs)
WHERE y IS NULL GROUP BY YearsExp
"""
)


def _dictionary(column: str) -> str:
    return f"""
SELECT {column} AS label, count(*) AS label_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS DOUBLE) AS label_index
FROM jobs GROUP BY {column}
"""


LABEL_DICTIONARIES_SQL = (
    _CLEANED
    + f"""
SELECT 'title' AS feature, * FROM ({_dictionary("Title")})
UNION ALL SELECT 'company' AS feature, * FROM ({_dictionary("Company")})
UNION ALL SELECT 'years_exp' AS feature, * FROM ({_dictionary("YearsExp")})
"""
)

YEARS_EXP_INDEX_SQL = (
    _CLEANED
    + f"""
, d AS ({_dictionary("YearsExp")})
SELECT jobs.*, d.label_index AS Factorized_YOE FROM jobs JOIN d ON jobs.YearsExp = d.label
"""
)

YEARS_EXP_ONE_HOT_SQL = (
    _CLEANED
    + f"""
, d AS ({_dictionary("YearsExp")})
SELECT jobs.*, d.label_index AS Factorized_YOE,
       list_transform(range((SELECT count(*) FROM d)), lambda i: CASE WHEN i = d.label_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS yoe_one_hot
FROM jobs JOIN d ON jobs.YearsExp = d.label
"""
)

TITLE_COMPANY_INDEX_SQL = (
    _CLEANED
    + f"""
, t AS ({_dictionary("Title")}), c AS ({_dictionary("Company")})
SELECT jobs.*, t.label_index AS index1, c.label_index AS index2
FROM jobs JOIN t ON jobs.Title = t.label JOIN c ON jobs.Company = c.label
"""
)

ASSEMBLE_FEATURES_SQL = (
    _CLEANED
    + f"""
, t AS ({_dictionary("Title")})
SELECT jobs.*, t.label_index AS index1, [t.label_index] AS features FROM jobs JOIN t ON jobs.Title = t.label
"""
)


def _best_split(feature: str, column: str) -> str:
    """Best threshold split of the label-index histogram of ``column``."""
    return f"""
SELECT * FROM (
  WITH h AS ({_dictionary(column)}),
  r AS (SELECT label_index AS x, label_count AS w,
               sum(label_count) OVER (ORDER BY label_index) AS wl,
               sum(label_count * label_index) OVER (ORDER BY label_index) AS sl,
               sum(label_count) OVER () AS wt, sum(label_count * label_index) OVER () AS st FROM h),
  cut AS (SELECT coalesce((SELECT x FROM r WHERE wl < wt
                           ORDER BY sl * sl / wl + (st - sl) * (st - sl) / (wt - wl) DESC, x LIMIT 1), 'inf'::DOUBLE) AS t),
  g AS (SELECT CASE WHEN x <= (SELECT t FROM cut) THEN 0 ELSE 1 END AS cluster,
               sum(w) AS size, sum(w * x) / sum(w) AS center, max(x) AS upper FROM r GROUP BY 1),
  c AS (SELECT g.cluster, g.center, g.size, g.upper, sum(r.w * (r.x - g.center) * (r.x - g.center)) AS cost
        FROM r JOIN g ON (CASE WHEN r.x <= (SELECT t FROM cut) THEN 0 ELSE 1 END) = g.cluster
        GROUP BY ALL)
  SELECT '{feature}' AS feature, CAST(cluster AS INTEGER) AS cluster, center, CAST(size AS BIGINT) AS size,
         upper, sum(cost) OVER () AS wssse FROM c)
"""


_SPLITS = _CLEANED + f", splits AS ({_best_split('title', 'Title')} UNION ALL {_best_split('company', 'Company')})\n"

KMEANS_COST_SQL = _SPLITS + "SELECT DISTINCT feature, wssse FROM splits"

KMEANS_CENTERS_SQL = _SPLITS + "SELECT feature, cluster, center, size FROM splits"

KMEANS_REPORT_SQL = (
    _SPLITS
    + """
SELECT feature, cluster, center, wssse,
       rtrim(rtrim(format('{:,.3f}', round(wssse, 3)), '0'), '.') AS wssse_text FROM splits
"""
)

COMPANY_NAME_VARIANTS_SQL = (
    _CLEANED
    + """
SELECT company_key, Company, postings, variants FROM (
  SELECT lower(trim(Company)) AS company_key, Company, count(*) AS postings,
         count(*) OVER (PARTITION BY lower(trim(Company))) AS variants
  FROM jobs GROUP BY Company)
WHERE variants > 1
"""
)

TITLE_CLUSTERS_SQL = (
    _CLEANED
    + f"""
, splits AS ({_best_split('title', 'Title')}),
  t AS ({_dictionary("Title")})
SELECT t.label AS Title, t.label_index AS title_index, t.label_count AS postings, s.cluster, s.center
FROM t JOIN splits s
  ON s.cluster = CASE WHEN t.label_index <= (SELECT upper FROM splits WHERE cluster = 0) THEN 0 ELSE 1 END
"""
)

SKILLS_BY_EXPERIENCE_SQL = (
    _CLEANED
    + _TOKENS
    + f"""
SELECT years_bracket, Skill, count(*) AS Count_of_skill FROM (
  SELECT Skill, CASE WHEN y IS NULL THEN 'unparsed' WHEN y < 0 THEN 'negative' WHEN y <= 1 THEN '0-1'
                     WHEN y <= 4 THEN '2-4' WHEN y <= 9 THEN '5-9' ELSE '10+' END AS years_bracket
  FROM (SELECT Skill, {_YEARS_MIN} AS y FROM tokens))
GROUP BY ALL
"""
)
