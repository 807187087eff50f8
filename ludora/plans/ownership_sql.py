"""Reference SQL (DuckDB dialect) for the neighbours by shared owners and the crawl plan."""

from ludora.plans.ingest_sql import APP_LIST_CTE
from ludora.plans.users_sql import LIBRARY_CTE

OWNER_NEIGHBORS_SQL = (
    "WITH"
    + LIBRARY_CTE
    + """,
owners AS (SELECT app_id, count(*) AS n FROM library GROUP BY app_id),
shared AS (
  SELECT a.app_id AS query_id, b.app_id AS item_id, count(*) AS common
  FROM library a JOIN library b ON a.user_id = b.user_id AND a.app_id <> b.app_id GROUP BY ALL
),
scored AS (
  SELECT s.*, 1 - common / (q.n + i.n - common) AS distance
  FROM shared s JOIN owners q ON q.app_id = query_id JOIN owners i ON i.app_id = item_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, item_id))::INTEGER AS rank, item_id, common, distance
FROM scored QUALIFY rank <= 20"""
)

CRAWL_PLAN_SQL = (
    "WITH"
    + APP_LIST_CTE
    + ","
    + LIBRARY_CTE
    + """,
done AS (
  SELECT DISTINCT r.endpoint, TRY_CAST(r.target AS BIGINT) AS target_id FROM api_responses r
  WHERE request_id IN (SELECT request_id FROM classified GROUP BY request_id HAVING bool_or(usable) OR count(*) >= 2)
),
players AS (SELECT user_id FROM player_names WHERE visibility <> 1),
needs AS (
  SELECT 'reviews' AS endpoint, app_id AS target_id FROM listed
  UNION ALL SELECT 'details', app_id FROM listed WHERE app_id NOT IN (SELECT app_id FROM game_catalog)
  UNION ALL SELECT 'owned', user_id FROM players WHERE user_id NOT IN (SELECT user_id FROM owned_games)
  UNION ALL SELECT 'friends', user_id FROM players WHERE user_id NOT IN (SELECT user_id FROM friend_links)
  UNION ALL SELECT 'recent', user_id FROM players
    WHERE user_id NOT IN (SELECT user_id FROM recent_games UNION ALL SELECT user_id FROM owned_games)
),
friendships AS (
  SELECT user_id, friend_id FROM friend_links WHERE user_id <> friend_id
  UNION SELECT friend_id, user_id FROM friend_links WHERE user_id <> friend_id
),
wanted AS (
  SELECT endpoint, target_id, CASE WHEN endpoint IN ('details', 'reviews')
    THEN (SELECT count(*) FROM library WHERE app_id = target_id)
    ELSE (SELECT count(*) FROM friendships WHERE user_id = target_id) END AS demand
  FROM needs ANTI JOIN done USING (endpoint, target_id)
)
SELECT *, (row_number() OVER (PARTITION BY endpoint ORDER BY demand DESC, target_id))::INTEGER AS rank FROM wanted"""
)
