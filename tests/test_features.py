from pyspark.sql import functions as F

from ludora.operators.common import materialize
from ludora.plans import features as feat


def vocab(spark, rows, size, min_df):
    terms = spark.createDataFrame(
        [(app, "c", t) for app, ts in rows for t in ts], "app_id bigint, channel string, term string"
    ).groupBy("app_id", "channel", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))
    channels = (feat.Channel("c", size, min_df, "unused"),)
    v = feat.fit_vocabulary(terms, channels)
    return [r.term for r in v.orderBy("term_index").collect()], terms, v, channels


def test_vocabulary_cases(spark):
    rows = [(1, ["x", "x", "x", "y"]), (2, ["y", "z"])]
    assert vocab(spark, rows, 10, 1)[0] == ["x", "y", "z"]
    assert vocab(spark, rows, 10, 2)[0] == ["y"]
    assert vocab(spark, rows, 1, 1)[0] == ["x"]
    assert vocab(spark, rows, 10, 3)[0] == []


def test_vocabulary_cut_ties_by_term(spark):
    rows = [(1, ["b", "a", "c", "d", "d"]), (2, ["e"])]
    # d has 2; a, b, c, e have 1 each: size 3 keeps d, then a, b.
    assert vocab(spark, rows, 3, 1)[0] == ["d", "a", "b"]


def test_many_terms_of_one_count_are_numbered_in_byte_order(spark):
    terms = sorted({f"{a}{b}" for a in ("", "a", "ab", "abc", "abcd", "é", "日本語", "😀") for b in ("x", "yy", "é", "1")})
    rows = [(1, [*terms, "often", "often"])]
    want = ["often", *sorted(terms, key=lambda t: t.encode())]
    assert vocab(spark, rows, 1000, 1)[0] == want
    assert vocab(spark, rows, 17, 1)[0] == want[:17]


def test_vectorize_first_row(spark):
    rows = [(1, ["x", "x", "x", "y"]), (2, ["y", "z"])]
    _, terms, v, channels = vocab(spark, rows, 10, 1)
    feats = feat.lookup_terms(terms, v, channels).where("app_id = 1")
    assert sorted((r.term_index, r["count"]) for r in feats.collect()) == [(0, 3), (1, 1)]


def test_vectors_hold_the_counts(spark):
    from pyspark.ml.linalg import SparseVector

    games = spark.createDataFrame([(1, "a", None), (2, None, "h")], "app_id bigint, name string, header_image string")
    features = spark.createDataFrame(
        [(1, "genres", "y", 2, 3), (1, "genres", "x", 0, 1), (1, "about", "z", 0, 2)],
        "app_id bigint, channel string, term string, term_index int, count int",
    )
    vocabulary = spark.createDataFrame([("genres", t) for t in "xwy"] + [("about", "z")], "channel string, term string")
    first, second = feat.feature_vectors(games, features, vocabulary).orderBy("app_id").collect()
    assert (first.genres, first.about) == (SparseVector(3, {0: 1.0, 2: 3.0}), SparseVector(1, {0: 2.0}))
    assert (second.genres, second.description) == (SparseVector(3, {}), SparseVector(0, {}))
    assert (first.name, second.header_image) == ("a", "h")


def test_counts_that_compress_well_are_not_broadcast(spark, monkeypatch):
    # Made-up counts: a few kilobytes on disk, though many rows.
    terms = spark.range(50_000).selectExpr("id app_id", "'about' channel", "'word' term", "1 count")
    vocabulary = spark.createDataFrame([("about", "word", 0, 50_000, 50_000)], "channel string, term string, term_index int, term_count long, doc_count long")
    whole = feat.broadcast_check
    monkeypatch.setattr(feat, "broadcast_check", lambda df: (whole(df)[0], False))
    found = feat.lookup_terms(materialize(terms), vocabulary)
    assert found.count() == 50_000
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
