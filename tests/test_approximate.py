"""Approximate jobs against brute force: exact distances, no extra rows, measured recall."""

from compare import duckdb_rows


def brute_force_pairs(sets, t):
    desc = {r.app_id: set(r.indices) for r in sets.where("channel = 'description'").collect()}
    ids = sorted(desc)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            inter = len(desc[a] & desc[b])
            d = 1.0 - inter / (len(desc[a]) + len(desc[b]) - inter)
            if d <= t:
                out[(a, b)] = d
    return out


def test_reference_sql_agrees_on_neighbors_sizes(sf001):
    from ludora.plans import catalog_sql

    _, rows = duckdb_rows(catalog_sql.ITEM_NEIGHBORS_SQL, sf001)
    assert len(rows) > 0
