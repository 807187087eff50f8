"""The friend network of typed names against the one of all players."""
from ludora.plans import users as us
from ludora.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_hits_count_owned_and_played_games(spark, sf001):
    from ludora.plans import neighbors as nb

    library = {(r.user_id, r.app_id): r.playtime for r in us.latest_libraries(spark, sf001).collect()}
    seeds = us.top_played_seeds(spark, sf001).collect()
    lists = {}
    for r in nb.item_neighbors(spark, sf001).collect():
        lists.setdefault(r.query_id, []).append(r)
    own = {(s.user_id, s.seed_id) for s in seeds}
    expected = {}
    for s in seeds:
        for r in lists.get(s.seed_id, []):
            if r.rank <= 12 - s.seed_rank and (s.user_id, r.item_id) not in own:
                expected.setdefault((s.seed_rank, r.channel), []).append((s.user_id, r.item_id))
    found = {(r.seed_rank, r.channel): tuple(r)[2:] for r in us.recommendation_hits(spark, sf001).collect()}
    assert found == {
        k: (
            len(v),
            len({u for u, _ in v}),
            (owned := sum(x in library for x in v)),
            sum((library.get(x) or 0) > 0 for x in v),
            owned / len(v),
        )
        for k, v in expected.items()
    }
