"""Reference SQL (DuckDB dialect) for the catalog, feature and neighbour jobs.

Each constant states, independently of the Spark plans, what one job returns
over the landed tables registered as views under their table names. Tests run
both and compare the results.
"""

from ludora.functions.text import STOP_WORDS

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"


def _tokens(expr: str, keep: str) -> str:
    cleaned = (
        f"lower(regexp_replace(regexp_replace({expr}, '<[^>\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*>', '', 'g'), "
        f"'{keep}', '', 'g'))"
    )
    split = (
        f"CASE WHEN {cleaned} = '' THEN [''] WHEN rtrim({cleaned}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({cleaned}), ' ') END"
    )
    return f"list_filter({split}, lambda x: NOT list_contains({_STOP_LIST}, x))"


LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY crawled_at DESC) AS rn FROM game_catalog
  ) WHERE rn = 1
)"""

COMPLETE_CTE = LATEST_CTE + """,
complete AS (
  SELECT app_id, name, header_image, detailed_description AS description, about_the_game AS about,
         pc_requirements || ' ' || linux_requirements || ' ' || mac_requirements AS device,
         [g.description FOR g IN genres] AS genre_labels,
         [c.description FOR c IN categories] AS category_labels,
         developers, publishers
  FROM latest
  WHERE type = 'game' AND detailed_description IS NOT NULL AND about_the_game IS NOT NULL
    AND pc_requirements IS NOT NULL AND linux_requirements IS NOT NULL AND mac_requirements IS NOT NULL
    AND genres IS NOT NULL AND categories IS NOT NULL AND developers IS NOT NULL AND publishers IS NOT NULL
)"""

TOKENS_CTE = COMPLETE_CTE + f""",
tokens AS (
  SELECT app_id, 'description' AS channel, {_tokens('description', '[^A-Za-z ]')} AS tokens FROM complete
  UNION ALL
  SELECT app_id, 'about', {_tokens('about', '[^A-Za-z ]')} FROM complete
  UNION ALL
  SELECT app_id, 'device', {_tokens('device', '[^A-Za-z0-9 ]')} FROM complete
)"""

VOCABULARY_CTE = TOKENS_CTE + """,
params(channel, size, min_df) AS (VALUES
  ('description', 100000, 100), ('about', 1000000, 1), ('device', 50000, 2), ('genres', 500, 10),
  ('categories', 500, 10), ('developers', 100000, 1), ('publishers', 100000, 1)
),
lists AS (
  SELECT app_id, channel, tokens AS terms FROM tokens
  UNION ALL SELECT app_id, 'genres', genre_labels FROM complete
  UNION ALL SELECT app_id, 'categories', category_labels FROM complete
  UNION ALL SELECT app_id, 'developers', developers FROM complete
  UNION ALL SELECT app_id, 'publishers', publishers FROM complete
),
doc_terms AS (
  SELECT app_id, channel, term, count(*) AS cnt
  FROM (SELECT app_id, channel, unnest(terms) AS term FROM lists)
  WHERE term IS NOT NULL
  GROUP BY ALL
),
stats AS (
  SELECT d.channel, d.term, sum(d.cnt)::BIGINT AS term_count, count(*)::BIGINT AS doc_count, p.size
  FROM doc_terms d JOIN params p USING (channel)
  GROUP BY d.channel, d.term, p.size, p.min_df
  HAVING count(*) >= p.min_df
),
vocabulary AS (
  SELECT channel, term, term_index, term_count, doc_count FROM (
    SELECT *, (row_number() OVER (PARTITION BY channel ORDER BY term_count DESC, encode(term)) - 1)::INTEGER
      AS term_index
    FROM stats
  ) WHERE term_index < size
),
features AS (
  SELECT d.app_id, d.channel, d.term, v.term_index, d.cnt::INTEGER AS count
  FROM doc_terms d JOIN vocabulary v USING (channel, term)
)"""

ITEMS_CTE = VOCABULARY_CTE + """,
eligible AS (
  SELECT c.app_id, c.name, c.header_image,
         list_sort(list_distinct(list(f.term) FILTER (WHERE f.channel = 'genres'))) AS genre_set
  FROM complete c JOIN features f USING (app_id)
  GROUP BY c.app_id, c.name, c.header_image
  HAVING count(DISTINCT f.channel) = 7
),
sets AS (
  SELECT e.*,
    list_sort(list(f.term_index) FILTER (WHERE f.channel = 'description')) AS s_description,
    list_sort(list(f.term_index) FILTER (WHERE f.channel = 'about')) AS s_about,
    list_sort(list(f.term_index) FILTER (WHERE f.channel = 'device')) AS s_device
  FROM eligible e JOIN features f USING (app_id)
  GROUP BY ALL
)"""


def _pairs_cte(cap: int) -> str:
    return f""",
cands AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY genre_set ORDER BY app_id) AS block_rank FROM sets
  ) WHERE block_rank <= {cap}
),
pairs AS (
  SELECT q.app_id AS query_id, c.app_id AS item_id, c.name, c.header_image,
    1 - len(list_intersect(q.s_description, c.s_description))::DOUBLE
        / (len(q.s_description) + len(c.s_description) - len(list_intersect(q.s_description, c.s_description)))
      AS d_description,
    1 - len(list_intersect(q.s_about, c.s_about))::DOUBLE
        / (len(q.s_about) + len(c.s_about) - len(list_intersect(q.s_about, c.s_about))) AS d_about,
    1 - len(list_intersect(q.s_device, c.s_device))::DOUBLE
        / (len(q.s_device) + len(c.s_device) - len(list_intersect(q.s_device, c.s_device))) + 0.1::DOUBLE
      AS d_device
  FROM sets q JOIN cands c ON q.genre_set = c.genre_set AND q.app_id <> c.app_id
)"""


CATALOG_LATEST_SQL = "WITH" + LATEST_CTE + "\nSELECT * FROM latest"

COUNT_BY_TYPE_SQL = "SELECT type, count(DISTINCT app_id)::BIGINT AS apps FROM game_catalog GROUP BY type"

COMPLETE_GAMES_SQL = "WITH" + COMPLETE_CTE + "\nSELECT * FROM complete"

TEXT_TOKENS_SQL = "WITH" + TOKENS_CTE + "\nSELECT * FROM tokens"

CHANNEL_VOCABULARY_SQL = "WITH" + VOCABULARY_CTE + "\nSELECT * FROM vocabulary"

CATALOG_FEATURES_SQL = "WITH" + VOCABULARY_CTE + "\nSELECT * FROM features"

ELIGIBLE_ITEMS_SQL = "WITH" + ITEMS_CTE + "\nSELECT app_id, name, header_image, genre_set FROM eligible"

GENRE_BLOCK_PROFILE_SQL = (
    "WITH"
    + ITEMS_CTE
    + "\nSELECT genre_set, count(*)::BIGINT AS items, (count(*) * (count(*) - 1))::BIGINT AS pairs"
    + " FROM eligible GROUP BY genre_set"
)

GENRE_CANDIDATES_SQL = (
    "WITH" + ITEMS_CTE + _pairs_cte(500) + "\nSELECT query_id, item_id FROM pairs"
)

CHANNEL_SCORES_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + """
SELECT query_id, item_id, 'description' AS channel, d_description AS distance FROM pairs
UNION ALL SELECT query_id, item_id, 'about', d_about FROM pairs
UNION ALL SELECT query_id, item_id, 'device', d_device FROM pairs"""
)

ITEM_NEIGHBORS_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + """,
best AS (
  SELECT *, least(d_description, d_about, d_device) AS score FROM pairs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score, item_id) AS rank FROM best
)
SELECT query_id, rank::INTEGER AS rank, item_id, name, header_image,
  CASE WHEN d_description = score THEN 'description' WHEN d_about = score THEN 'about' ELSE 'device' END
    AS channel,
  score AS distance
FROM ranked WHERE rank <= 20"""
)
