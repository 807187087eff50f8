"""Reference SQL (DuckDB dialect) for the crawl-ingestion and profile-unwrapping jobs."""

REPLIES_CTE = """
replies AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt) AS dup FROM api_responses
  ) WHERE dup = 1
),
considered AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt) AS rn
    FROM replies WHERE status <> 429
  ) WHERE rn <= 2
),
parsed AS (
  SELECT *, coalesce(json_valid(body), false) AS ok_json,
    CASE WHEN coalesce(json_valid(body), false) THEN body END AS j FROM considered
),
shaped AS (
  SELECT *,
    status = 200 AND ok_json AND coalesce(CASE endpoint
      WHEN 'app_list' THEN json_type(j) = 'ARRAY' OR coalesce(json_type(j, '$.applist.apps') = 'ARRAY', false)
      WHEN 'details' THEN json_type(j) = 'OBJECT' AND list_contains(json_keys(j), target)
        AND json_type(json_extract(j, '$."' || target || '".success')) = 'BOOLEAN'
        AND json_extract_string(j, '$."' || target || '".success') = 'true'
        AND json_type(json_extract(j, '$."' || target || '".data')) = 'OBJECT'
      WHEN 'reviews' THEN json_type(j, '$.success') IN ('UBIGINT', 'BIGINT')
        AND json_extract(j, '$.success')::BIGINT = 1 AND json_type(j, '$.query_summary') = 'OBJECT'
      WHEN 'resolve' THEN json_type(j, '$.response') = 'OBJECT'
      WHEN 'owned' THEN json_type(j, '$.response') = 'OBJECT'
      WHEN 'recent' THEN json_type(j, '$.response') = 'OBJECT'
      WHEN 'friends' THEN json_type(j, '$.friendslist') = 'OBJECT'
      ELSE false END, false) AS usable
  FROM parsed
),
classified AS (
  SELECT *,
    min(CASE WHEN usable THEN attempt END) OVER (PARTITION BY request_id) AS first_usable,
    CASE
      WHEN status <> 200 THEN 'http_status'
      WHEN NOT ok_json OR NOT (json_type(j) = 'OBJECT' OR (endpoint = 'app_list' AND json_type(j) = 'ARRAY'))
        THEN 'malformed'
      WHEN endpoint = 'details' AND NOT list_contains(json_keys(j), target) THEN 'wrong_key'
      ELSE 'unsuccessful'
    END AS reason
  FROM shaped
),
valid AS (
  SELECT request_id, endpoint, target, attempt, body, fetched_at, j FROM classified
  WHERE usable AND attempt = first_usable
)"""

APP_LIST_CTE = REPLIES_CTE + """,
list_elems AS (
  SELECT request_id, fetched_at, target, unnest(
    CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
         ELSE json_extract(j, '$.applist.apps[*]') END) AS e
  FROM valid WHERE endpoint = 'app_list'
),
app_rows AS (
  SELECT request_id, fetched_at, target,
    CASE WHEN json_type(e, '$.appid') IN ('UBIGINT', 'BIGINT') THEN json_extract(e, '$.appid')::BIGINT END AS app_id,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name
  FROM list_elems
),
newest_list AS (
  SELECT request_id FROM valid WHERE endpoint = 'app_list' AND target = 'all'
  ORDER BY fetched_at DESC, request_id DESC LIMIT 1
),
listed AS (
  SELECT DISTINCT app_id FROM app_rows WHERE app_id IS NOT NULL AND request_id IN (SELECT request_id FROM newest_list)
)"""

USER_CTE = REPLIES_CTE + """,
chosen AS (
  SELECT * FROM (
    SELECT endpoint, TRY_CAST(target AS BIGINT) AS user_id, request_id, j, fetched_at,
      row_number() OVER (PARTITION BY endpoint, TRY_CAST(target AS BIGINT) ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM valid WHERE endpoint IN ('owned', 'recent', 'friends') AND TRY_CAST(target AS BIGINT) IS NOT NULL
  ) WHERE rn = 1
),
game_lists AS (
  SELECT endpoint, user_id, fetched_at,
    CASE WHEN json_type(j, '$.response.games') = 'ARRAY' THEN json_extract(j, '$.response.games[*]') END AS games
  FROM chosen WHERE endpoint IN ('owned', 'recent')
),
game_elems AS (
  SELECT endpoint, user_id, fetched_at, unnest(games) AS e, generate_subscripts(games, 1) - 1 AS position
  FROM game_lists
),
owned_rows AS (
  SELECT user_id,
    CASE WHEN json_type(e, '$.appid') IN ('UBIGINT', 'BIGINT') THEN json_extract(e, '$.appid')::BIGINT END AS app_id,
    TRY_CAST(json_extract(e, '$.playtime_forever') AS BIGINT) AS playtime,
    position::INTEGER AS position, fetched_at
  FROM game_elems WHERE endpoint = 'owned'
),
recent_rows AS (
  SELECT user_id,
    CASE WHEN json_type(e, '$.appid') IN ('UBIGINT', 'BIGINT') THEN json_extract(e, '$.appid')::BIGINT END AS app_id,
    TRY_CAST(json_extract(e, '$.playtime_2weeks') AS BIGINT) AS playtime_2weeks,
    TRY_CAST(json_extract(e, '$.playtime_forever') AS BIGINT) AS playtime,
    position::INTEGER AS position
  FROM game_elems WHERE endpoint = 'recent' AND position < 100
),
friend_elems AS (
  SELECT user_id, unnest(
    CASE WHEN json_type(j, '$.friendslist.friends') = 'ARRAY' THEN json_extract(j, '$.friendslist.friends[*]') END
  ) AS e
  FROM chosen WHERE endpoint = 'friends'
),
friend_rows AS (
  SELECT user_id, TRY_CAST(json_extract_string(e, '$.userid') AS BIGINT) AS friend_id,
    CASE WHEN TRY_CAST(json_extract(e, '$.friend_since') AS BIGINT) <> 0
      THEN to_timestamp(TRY_CAST(json_extract(e, '$.friend_since') AS BIGINT)) END AS friend_since
  FROM friend_elems
)"""

FIRST_VALID_RESPONSES_SQL = "WITH" + REPLIES_CTE + "\nSELECT * EXCLUDE (j) FROM valid"

REJECTED_RESPONSES_SQL = (
    "WITH"
    + REPLIES_CTE
    + """
SELECT endpoint, request_id, attempt, reason FROM classified
WHERE NOT usable AND (first_usable IS NULL OR attempt < first_usable)"""
)

CRAWL_STATUS_SUMMARY_SQL = (
    "WITH"
    + REPLIES_CTE
    + """
SELECT endpoint, status, count(*)::BIGINT AS replies, count(DISTINCT request_id)::BIGINT AS requests,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM replies GROUP BY endpoint, status"""
)

READ_APP_LIST_SQL = (
    "WITH" + APP_LIST_CTE + "\nSELECT request_id, app_id, name FROM app_rows WHERE app_id IS NOT NULL"
)

REVIEW_SCORES_SQL = (
    "WITH"
    + REPLIES_CTE
    + """,
summaries AS (
  SELECT * FROM (
    SELECT TRY_CAST(target AS BIGINT) AS app_id, json_extract(j, '$.query_summary') AS s,
      row_number() OVER (PARTITION BY TRY_CAST(target AS BIGINT) ORDER BY request_id, attempt) AS rn
    FROM valid WHERE endpoint = 'reviews' AND TRY_CAST(target AS BIGINT) IS NOT NULL
  ) WHERE rn = 1
),
typed AS (
  SELECT app_id,
    CASE WHEN json_type(s, '$.total_reviews') IN ('UBIGINT', 'BIGINT') THEN json_extract(s, '$.total_reviews')::BIGINT END AS total_reviews,
    CASE WHEN json_type(s, '$.total_positive') IN ('UBIGINT', 'BIGINT') THEN json_extract(s, '$.total_positive')::BIGINT END AS total_positive,
    CASE WHEN json_type(s, '$.total_negative') IN ('UBIGINT', 'BIGINT') THEN json_extract(s, '$.total_negative')::BIGINT END AS total_negative,
    CASE WHEN json_type(s, '$.review_score') IN ('UBIGINT', 'BIGINT') THEN json_extract(s, '$.review_score')::BIGINT END AS review_score,
    json_extract_string(s, '$.review_score_desc') AS review_score_desc
  FROM summaries
)
SELECT *, CASE WHEN total_reviews <> 0 THEN total_positive::DOUBLE / total_reviews END AS positive_share FROM typed"""
)

DETAIL_KEYS_CTE = """,
detail_records AS (
  SELECT DISTINCT TRY_CAST(target AS BIGINT) AS app_id FROM valid
  WHERE endpoint = 'details' AND TRY_CAST(target AS BIGINT) IS NOT NULL
)"""

INGEST_PROGRESS_SQL = (
    "WITH"
    + APP_LIST_CTE
    + """,
endpoints(endpoint) AS (VALUES ('details'), ('reviews')),
processed AS (
  SELECT endpoint, count(DISTINCT TRY_CAST(target AS BIGINT)) AS processed FROM api_responses
  WHERE endpoint IN ('details', 'reviews') AND TRY_CAST(target AS BIGINT) IN (SELECT app_id FROM listed)
  GROUP BY endpoint
)
SELECT e.endpoint, (SELECT count(*) FROM listed)::BIGINT AS listed, coalesce(p.processed, 0)::BIGINT AS processed,
  CASE WHEN (SELECT count(*) FROM listed) > 0
    THEN coalesce(p.processed, 0)::DOUBLE / (SELECT count(*) FROM listed) END AS share
FROM endpoints e LEFT JOIN processed p USING (endpoint)"""
)

MISSING_APP_RECORDS_SQL = (
    "WITH"
    + APP_LIST_CTE
    + DETAIL_KEYS_CTE
    + """
SELECT app_id, app_id IN (
  SELECT TRY_CAST(target AS BIGINT) FROM api_responses WHERE endpoint = 'details' AND TRY_CAST(target AS BIGINT) IS NOT NULL
) AS requested
FROM listed WHERE app_id NOT IN (SELECT app_id FROM detail_records)"""
)

PENDING_DETAILS_SQL = (
    "WITH"
    + APP_LIST_CTE
    + """,
req AS (
  SELECT DISTINCT request_id, TRY_CAST(target AS BIGINT) AS app_id FROM api_responses WHERE endpoint = 'details'
),
finished AS (
  SELECT request_id FROM classified WHERE endpoint = 'details'
  GROUP BY request_id HAVING bool_or(usable) OR count(*) >= 2
),
flags AS (
  SELECT app_id, bool_or(request_id IN (SELECT request_id FROM finished)) AS done,
    bool_or(request_id NOT IN (SELECT request_id FROM finished)) AS tried
  FROM req GROUP BY app_id
)
SELECT l.app_id, coalesce(f.tried, false) AS tried
FROM listed l LEFT JOIN flags f USING (app_id) WHERE NOT coalesce(f.done, false)"""
)

APP_LIST_DIFF_SQL = """
WITH old AS (SELECT DISTINCT app_id FROM app_snapshots WHERE snapshot_at = (SELECT min(snapshot_at) FROM app_snapshots)),
new AS (SELECT DISTINCT app_id FROM app_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM app_snapshots))
SELECT app_id, 'added' AS change FROM new WHERE app_id NOT IN (SELECT app_id FROM old)
UNION ALL
SELECT app_id, 'removed' FROM old WHERE app_id NOT IN (SELECT app_id FROM new)"""

REFRESH_APP_LIST_SQL = (
    "WITH"
    + APP_LIST_CTE
    + """,
saved AS (SELECT DISTINCT app_id FROM app_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM app_snapshots)),
changed AS (
  SELECT EXISTS (SELECT app_id FROM listed EXCEPT SELECT app_id FROM saved)
      OR EXISTS (SELECT app_id FROM saved EXCEPT SELECT app_id FROM listed) AS c
)
SELECT app_id FROM listed WHERE (SELECT c FROM changed)"""
)

UNWRAP_OWNED_SQL = (
    "WITH" + USER_CTE + "\nSELECT user_id, app_id, playtime, position FROM owned_rows WHERE app_id IS NOT NULL"
)

UNWRAP_RECENT_SQL = "WITH" + USER_CTE + "\nSELECT * FROM recent_rows WHERE app_id IS NOT NULL"

UNWRAP_FRIENDS_SQL = "WITH" + USER_CTE + "\nSELECT * FROM friend_rows WHERE friend_id IS NOT NULL"

_FORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

RESOLVE_NAMES_SQL = f"""
WITH typed AS (SELECT DISTINCT target AS name FROM api_responses WHERE endpoint = 'resolve'),
directory AS (
  SELECT {_FORM.format(c='vanity_name')} AS form, min(user_id) AS user_id
  FROM player_names WHERE vanity_name IS NOT NULL GROUP BY 1
)
SELECT t.name, d.user_id FROM typed t LEFT JOIN directory d ON {_FORM.format(c='t.name')} = d.form"""

VANITY_NAME_CONFLICTS_SQL = f"""
WITH named AS (
  SELECT {_FORM.format(c='vanity_name')} AS match_form, user_id, vanity_name
  FROM player_names WHERE vanity_name IS NOT NULL
)
SELECT match_form, user_id, vanity_name, count(*) OVER (PARTITION BY match_form)::BIGINT AS users
FROM named QUALIFY count(*) OVER (PARTITION BY match_form) > 1"""

INGEST_USER_PROFILES_SQL = (
    "WITH"
    + USER_CTE
    + """,
users AS (
  SELECT DISTINCT TRY_CAST(target AS BIGINT) AS user_id FROM api_responses
  WHERE endpoint IN ('owned', 'recent', 'friends') AND TRY_CAST(target AS BIGINT) IS NOT NULL
),
private AS (
  SELECT user_id FROM chosen WHERE endpoint = 'owned' AND json_type(j, '$.response') = 'OBJECT'
    AND json_extract(j, '$.response.games') IS NULL
  UNION
  SELECT TRY_CAST(target AS BIGINT) FROM api_responses WHERE endpoint = 'friends' AND status = 401
),
resolved AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.response.userid') AS BIGINT)
    AS user_id
  FROM api_responses WHERE endpoint = 'resolve'
)
SELECT u.user_id,
  (SELECT count(*) FROM owned_rows o WHERE o.user_id = u.user_id AND o.app_id IS NOT NULL)::BIGINT AS owned_games,
  (SELECT count(*) FROM recent_rows r WHERE r.user_id = u.user_id AND r.app_id IS NOT NULL)::BIGINT AS recent_games,
  (SELECT count(*) FROM friend_rows f WHERE f.user_id = u.user_id AND f.friend_id IS NOT NULL)::BIGINT AS friends,
  u.user_id IN (SELECT user_id FROM private WHERE user_id IS NOT NULL) AS private,
  u.user_id IN (SELECT user_id FROM resolved WHERE user_id IS NOT NULL) AS resolved
FROM users u"""
)
