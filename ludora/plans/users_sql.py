"""Reference SQL (DuckDB dialect) for the library, recommendation and friend-network jobs."""

from ludora.plans.catalog_sql import ITEMS_CTE, LATEST_CTE, _pairs_cte
from ludora.plans.ingest_sql import USER_CTE

LIBRARY_CTE = """
library AS (
  SELECT DISTINCT ON (user_id, app_id) user_id, app_id, playtime_forever AS playtime, position, fetched_at
  FROM owned_games o
  WHERE fetched_at = (SELECT max(fetched_at) FROM owned_games i WHERE i.user_id = o.user_id)
),
recent AS (
  SELECT DISTINCT user_id, app_id FROM recent_games r
  WHERE fetched_at = (SELECT max(fetched_at) FROM recent_games i WHERE i.user_id = r.user_id)
)"""

SEEDS_CTE = LIBRARY_CTE + """,
seeds AS (
  SELECT * FROM (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY playtime DESC, position))::INTEGER AS seed_rank,
      app_id AS seed_id, playtime
    FROM library
  ) WHERE seed_rank <= 5
)"""

NEIGHBORS_CTE = ITEMS_CTE + _pairs_cte(500) + """,
best AS (SELECT *, least(d_description, d_about, d_device) AS score FROM pairs),
neighbors AS (
  SELECT * FROM (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, item_id))::INTEGER AS rank,
      item_id, name, header_image FROM best
  ) WHERE rank <= 20
),""" + SEEDS_CTE + """,
recs AS (
  SELECT s.user_id, s.seed_rank, s.seed_id, n.rank, n.item_id, n.name, n.header_image,
    'https://store.example.com/app/' || n.item_id::VARCHAR AS url
  FROM seeds s JOIN neighbors n ON n.query_id = s.seed_id AND n.rank <= 12 - s.seed_rank
)"""

LATEST_LIBRARIES_SQL = "WITH" + LIBRARY_CTE + "\nSELECT * FROM library"

TOP_PLAYED_SEEDS_SQL = "WITH" + SEEDS_CTE + "\nSELECT * FROM seeds"

USER_LIBRARY_SUMMARY_SQL = (
    "WITH"
    + LIBRARY_CTE
    + """,
owned AS (
  SELECT user_id, count(*) AS owned, sum(playtime) AS total_playtime, count(*) FILTER (WHERE playtime = 0) AS unplayed
  FROM library GROUP BY user_id
),
rec AS (
  SELECT r.user_id, count(*) AS recent, count(*) FILTER (WHERE l.app_id IS NULL) AS recent_not_owned
  FROM recent r LEFT JOIN library l USING (user_id, app_id) GROUP BY r.user_id
)
SELECT coalesce(o.user_id, r.user_id) AS user_id, coalesce(owned, 0)::BIGINT AS owned,
  coalesce(total_playtime, 0)::BIGINT AS total_playtime, coalesce(unplayed, 0)::BIGINT AS unplayed,
  coalesce(recent, 0)::BIGINT AS recent, coalesce(recent_not_owned, 0)::BIGINT AS recent_not_owned
FROM owned o FULL OUTER JOIN rec r USING (user_id)"""
)

GAME_POPULARITY_SQL = (
    "WITH"
    + LIBRARY_CTE
    + """
SELECT app_id, count(*)::BIGINT AS owners, count(*) FILTER (WHERE playtime > 0)::BIGINT AS played_owners,
  sum(playtime)::BIGINT AS total_playtime, median(playtime)::DOUBLE AS median_playtime
FROM library GROUP BY app_id"""
)

UPSERT_LIBRARIES_SQL = (
    "WITH"
    + LIBRARY_CTE
    + ","
    + USER_CTE
    + """,
crawl_fetch AS (SELECT user_id, fetched_at AS crawl_at FROM chosen WHERE endpoint = 'owned'),
landed_fetch AS (SELECT user_id, max(fetched_at) AS landed_at FROM library GROUP BY user_id),
winner AS (
  SELECT coalesce(c.user_id, l.user_id) AS user_id,
    CASE WHEN l.landed_at IS NULL OR c.crawl_at > l.landed_at THEN 'crawl' ELSE 'landed' END AS source
  FROM crawl_fetch c FULL OUTER JOIN landed_fetch l USING (user_id)
),
crawled AS (
  SELECT DISTINCT ON (user_id, app_id) user_id, app_id, playtime, position, fetched_at
  FROM owned_rows WHERE app_id IS NOT NULL ORDER BY user_id, app_id, position
),
merged AS (
  SELECT *, 'landed' AS source FROM library
  UNION ALL SELECT *, 'crawl' FROM crawled
)
SELECT m.* FROM merged m JOIN winner w USING (user_id, source)"""
)

LIBRARY_LISTING_SQL = (
    "WITH"
    + LATEST_CTE
    + ","
    + LIBRARY_CTE
    + """
SELECT l.user_id, l.position, l.app_id, l.playtime, c.name, c.short_description, c.header_image,
  CASE WHEN c.app_id IS NOT NULL THEN 'https://store.example.com/app/' || c.app_id::VARCHAR END AS url,
  array_to_string(c.publishers, ', ') AS publishers,
  CASE WHEN regexp_matches(c.release_date.date, '^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}$')
    THEN try_strptime(c.release_date.date, '%d %b, %Y')::DATE END AS release_date
FROM library l LEFT JOIN latest c USING (app_id)"""
)

USER_RECOMMENDATIONS_SQL = "WITH" + NEIGHBORS_CTE + "\nSELECT * FROM recs"

SEEDS_WITHOUT_LISTS_SQL = (
    "WITH"
    + NEIGHBORS_CTE
    + """
SELECT s.user_id, count(*)::BIGINT AS seeds,
  count(*) FILTER (WHERE s.seed_id NOT IN (SELECT query_id FROM neighbors))::BIGINT AS seeds_without_list,
  (SELECT count(*) FROM recs r WHERE r.user_id = s.user_id)::BIGINT AS rows
FROM seeds s GROUP BY s.user_id"""
)

FRIENDS_CTE = """
edges AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, friend_id FROM friend_links UNION ALL SELECT friend_id, user_id FROM friend_links
  ) WHERE user_id <> friend_id
),
hop1 AS (
  SELECT p.user_id AS seed_id, e.friend_id AS user_id, 1::BIGINT AS walks
  FROM player_names p JOIN edges e ON e.user_id = p.user_id
),
hop2 AS (
  SELECT h.seed_id, e.friend_id AS user_id, sum(h.walks)::BIGINT AS walks
  FROM hop1 h JOIN edges e ON e.user_id = h.user_id GROUP BY ALL
),
hop3 AS (
  SELECT h.seed_id, e.friend_id AS user_id, sum(h.walks)::BIGINT AS walks
  FROM hop2 h JOIN edges e ON e.user_id = h.user_id GROUP BY ALL
),
walks AS (
  SELECT seed_id, 1 AS hop, user_id, walks FROM hop1
  UNION ALL SELECT seed_id, 2, user_id, walks FROM hop2
  UNION ALL SELECT seed_id, 3, user_id, walks FROM hop3
)"""

FRIEND_EDGES_CLEAN_SQL = "WITH" + FRIENDS_CTE + "\nSELECT * FROM edges"

FRIEND_WALKS_SQL = "WITH" + FRIENDS_CTE + "\nSELECT seed_id, hop::INTEGER AS hop, user_id, walks FROM walks"

FRIEND_NETWORK_COUNTS_SQL = (
    "WITH"
    + FRIENDS_CTE
    + ","
    + LIBRARY_CTE
    + """,
per_hop AS (
  SELECT seed_id, sum(walks) FILTER (WHERE hop = 1) AS hop1, sum(walks) FILTER (WHERE hop = 2) AS hop2,
    sum(walks) FILTER (WHERE hop = 3) AS hop3
  FROM walks GROUP BY seed_id
),
rc AS (SELECT user_id, count(*) AS n FROM recent GROUP BY user_id),
oc AS (SELECT user_id, count(*) AS n FROM library GROUP BY user_id),
reach AS (
  SELECT h.seed_id, sum(h.walks * coalesce(rc.n, 0)) AS recent_games, sum(h.walks * coalesce(oc.n, 0)) AS owned_games
  FROM hop3 h LEFT JOIN rc USING (user_id) LEFT JOIN oc USING (user_id) GROUP BY h.seed_id
)
SELECT p.user_id AS seed_id, coalesce(hop1, 0)::BIGINT AS hop1, coalesce(hop2, 0)::BIGINT AS hop2,
  coalesce(hop3, 0)::BIGINT AS hop3, coalesce(recent_games, 0)::BIGINT AS recent_games,
  coalesce(owned_games, 0)::BIGINT AS owned_games
FROM (SELECT DISTINCT user_id FROM player_names) p
LEFT JOIN per_hop ph ON ph.seed_id = p.user_id LEFT JOIN reach r ON r.seed_id = p.user_id"""
)

FRIEND_NETWORK_GAMES_SQL = (
    "WITH"
    + FRIENDS_CTE
    + ","
    + LIBRARY_CTE
    + """,
o AS (SELECT h.seed_id, l.app_id, sum(h.walks) AS w FROM hop3 h JOIN library l USING (user_id) GROUP BY ALL),
r AS (SELECT h.seed_id, x.app_id, sum(h.walks) AS w FROM hop3 h JOIN recent x USING (user_id) GROUP BY ALL)
SELECT coalesce(o.seed_id, r.seed_id) AS seed_id, coalesce(o.app_id, r.app_id) AS app_id,
  coalesce(o.w, 0)::BIGINT AS owned_walks, coalesce(r.w, 0)::BIGINT AS recent_walks
FROM o FULL OUTER JOIN r ON o.seed_id = r.seed_id AND o.app_id = r.app_id"""
)

TOP_FRIEND_HUBS_SQL = (
    "WITH"
    + FRIENDS_CTE
    + """
SELECT (row_number() OVER (ORDER BY degree DESC, user_id))::INTEGER AS rank, user_id, degree FROM (
  SELECT user_id, count(DISTINCT friend_id)::BIGINT AS degree FROM edges GROUP BY user_id
) ORDER BY degree DESC, user_id LIMIT 100"""
)
