"""Reference SQL (DuckDB dialect) for cards, validation, per-channel search, duplicates, signatures,
message offsets, stream landing and the catalog merges."""

from ludora.functions import similarity as sim
from ludora.plans import approximate
from ludora.plans.catalog_sql import ITEMS_CTE, LATEST_CTE, _pairs_cte
from ludora.plans.ingest_sql import REPLIES_CTE

_WS = "[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

ITEM_CARDS_SQL = (
    "WITH"
    + LATEST_CTE
    + """
SELECT app_id, name, short_description, header_image,
  'https://store.example.com/app/' || app_id::VARCHAR AS url,
  array_to_string(publishers, ', ') AS publishers,
  CASE WHEN regexp_matches(release_date.date, '^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}$')
    THEN try_strptime(release_date.date, '%d %b, %Y')::DATE END AS release_date
FROM latest"""
)


def _bad(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL AND NOT coalesce(json_valid({col}) AND "
        f"json_type(CASE WHEN json_valid({col}) THEN {col} END) IN ('OBJECT', 'ARRAY'), false) "
        "THEN 'bad_requirements' END"
    )


_MISSING = [
    "detailed_description",
    "about_the_game",
    "pc_requirements",
    "linux_requirements",
    "mac_requirements",
    "genres",
    "categories",
    "developers",
    "publishers",
]

CATALOG_VALIDATION_SQL = (
    "WITH"
    + LATEST_CTE
    + """,
problems AS (
  SELECT app_id, unnest(["""
    + ",\n    ".join(f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in _MISSING)
    + ",\n    "
    + ",\n    ".join(_bad(c) for c in ["pc_requirements", "linux_requirements", "mac_requirements"])
    + f""",
    CASE WHEN type IS NOT NULL AND type <> lower(regexp_replace(type, '^{_WS}+|{_WS}+$', '', 'g'))
      THEN 'type_variant' END,
    CASE WHEN type IS NULL THEN 'null_type' END,
    CASE WHEN name IS NULL OR regexp_replace(name, '{_WS}', '', 'g') = '' THEN 'blank_name' END
  ]) AS problem FROM latest
)
SELECT DISTINCT app_id, problem FROM problems WHERE problem IS NOT NULL"""
)

_SCORES = """,
scores AS (
  SELECT query_id, item_id, 'description' AS channel, d_description AS distance FROM pairs
  UNION ALL SELECT query_id, item_id, 'about', d_about FROM pairs
  UNION ALL SELECT query_id, item_id, 'device', d_device FROM pairs
)"""

CHANNEL_TOP_K_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + _SCORES
    + """
SELECT query_id, channel, rank::INTEGER AS rank, item_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id, channel ORDER BY distance, item_id) AS rank FROM scores
) WHERE rank <= 500"""
)

SIMILAR_ITEMS_FOR_APP_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + _SCORES
    + """
SELECT channel, rank::INTEGER AS rank, item_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY distance, item_id) AS rank FROM scores
  WHERE query_id = (SELECT min(app_id) FROM sets)
) WHERE rank <= 500"""
)

_NEIGHBORS = """,
best AS (SELECT *, least(d_description, d_about, d_device) AS score FROM pairs),
neighbors AS (
  SELECT query_id, rank::INTEGER AS rank, item_id, name, header_image,
    CASE WHEN d_description = score THEN 'description' WHEN d_about = score THEN 'about' ELSE 'device' END
      AS channel, score AS distance
  FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score, item_id) AS rank FROM best)
  WHERE rank <= 20
)"""

ITEMS_WITHOUT_NEIGHBORS_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + _NEIGHBORS
    + "\nSELECT app_id, name, genre_set FROM sets WHERE app_id NOT IN (SELECT query_id FROM neighbors)"
)

NEIGHBOR_LOOKUP_SQL = (
    "WITH"
    + ITEMS_CTE
    + _pairs_cte(500)
    + _NEIGHBORS
    + "\nSELECT * FROM neighbors WHERE query_id IN (SELECT app_id FROM recent_games)"
)

EXACT_DUPLICATE_TEXTS_SQL = (
    "WITH"
    + ITEMS_CTE
    + """,
rows AS (
  SELECT 'description' AS channel, app_id, s_description AS s FROM sets
  UNION ALL SELECT 'about', app_id, s_about FROM sets
  UNION ALL SELECT 'device', app_id, s_device FROM sets
)
SELECT channel, app_id, group_size, group_min_id FROM (
  SELECT channel, app_id, count(*) OVER (PARTITION BY channel, s)::BIGINT AS group_size,
    min(app_id) OVER (PARTITION BY channel, s) AS group_min_id FROM rows
) WHERE group_size >= 2"""
)


def _signature(channel: str) -> str:
    parts = [
        f"list_min(list_transform(indices, lambda i: ((1 + i::BIGINT) * {a} + {b}) % {sim.MINHASH_PRIME}))"
        for a, b in approximate.coefficients()[channel]
    ]
    return "[" + ", ".join(parts) + "]"


MINHASH_SIGNATURES_SQL = (
    "WITH"
    + ITEMS_CTE
    + """,
channel_sets AS (
  SELECT f.app_id, f.channel, list(f.term_index) AS indices
  FROM features f WHERE f.app_id IN (SELECT app_id FROM eligible) GROUP BY ALL
)
SELECT app_id, channel, CASE channel """
    + " ".join(f"WHEN '{c}' THEN {_signature(c)}" for c in approximate.coefficients())
    + " END AS signature FROM channel_sets"
)

MESSAGE_OFFSETS_SQL = """
WITH pos AS (
  SELECT topic, "partition", "offset", max("timestamp") AS ts FROM catalog_messages GROUP BY ALL
),
flagged AS (
  SELECT *, coalesce(ts < max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM pos
)
SELECT topic, "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing, count(*) FILTER (WHERE late)::BIGINT AS late,
  max(ts) AS max_timestamp
FROM flagged GROUP BY topic, "partition\""""

DECODED_CTE = """
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", v,
    coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
      AND json_type(CASE WHEN json_valid(v) THEN v END, '$.appid') IN ('UBIGINT', 'BIGINT'), false) AS ok
  FROM (SELECT *, decode(value) AS v FROM catalog_messages)
),
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN ok THEN json_extract(v, '$.appid')::BIGINT END AS app_id,
    CASE WHEN ok THEN json_extract_string(v, '$.type') END AS type,
    CASE WHEN ok THEN json_extract_string(v, '$.name') END AS name,
    ok
  FROM decoded
)"""

LAND_CATALOG_STREAM_SQL = "WITH" + DECODED_CTE + "\nSELECT * FROM msg"


def _merge(with_crawl: bool) -> str:
    crawl = ""
    if with_crawl:
        crawl = """
  UNION ALL
  SELECT app_id, version_at, 'crawl', 2, NULL, NULL, NULL, type, name FROM (
    SELECT TRY_CAST(target AS BIGINT) AS app_id, fetched_at AS version_at,
      json_extract_string(j, '$."' || target || '".data.type') AS type,
      json_extract_string(j, '$."' || target || '".data.name') AS name,
      row_number() OVER (PARTITION BY TRY_CAST(target AS BIGINT) ORDER BY request_id, attempt) AS rn
    FROM valid WHERE endpoint = 'details' AND TRY_CAST(target AS BIGINT) IS NOT NULL
  ) WHERE rn = 1"""
    ctes = LATEST_CTE + "," + DECODED_CTE + ("," + REPLIES_CTE if with_crawl else "")
    return (
        "WITH"
        + ctes
        + """,
versions(app_id, version_at, source, source_rank, topic, "partition", "offset", type, name) AS (
  SELECT app_id, crawled_at, 'catalog', 1, NULL, NULL, NULL, type, name FROM latest
  UNION ALL
  SELECT app_id, "timestamp", 'message', 3, topic, "partition", "offset", type, name FROM msg WHERE ok"""
        + crawl
        + """
)
SELECT app_id, version_at, source, type, name FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id
    ORDER BY version_at DESC, source_rank DESC, topic DESC NULLS LAST, "partition" DESC NULLS LAST,
      "offset" DESC NULLS LAST) AS rn
  FROM versions
) WHERE rn = 1"""
    )


UPSERT_CATALOG_SQL = _merge(with_crawl=True)

STREAM_CATALOG_UPSERT_SQL = _merge(with_crawl=False)
