from pyspark.sql import functions as F

from ludora.functions import text


def tokens_of(spark, values, keep_digits=False):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = df.select(text.text_channel_tokens(F.col("t"), keep_digits).alias("x")).collect()
    return [r.x for r in out]


def test_hand_worked_tokens(spark):
    cases = {
        "<p>The Red fox</p>": ["red", "fox"],
        "red<br>fox": ["redfox"],
        "red\nfox": ["redfox"],
        "red 42 fox ": ["red", "", "fox"],
        "don't &amp; café": ["dont", "amp", "caf"],
        "x<b\nc>y": ["xbcy"],
        "123": [""],
        "1 2": [],
        "": [""],
        "a<b<c>d": ["ad"],
    }
    got = tokens_of(spark, list(cases))
    assert got == list(cases.values())


def test_device_keeps_digits(spark):
    df = spark.createDataFrame([("2.4 GHz, 8GB",)], "t string")
    assert df.select(text.keep_alnum(F.col("t"))).first()[0] == "24 GHz 8GB"


def test_stop_words_match_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert text.STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_matches_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    values = ["  lead", "a  b", "trail  ", "", "   ", "Mixed Case the of", "x\ty"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    ml = StopWordsRemover(inputCol="raw", outputCol="ml").transform(Tokenizer(inputCol="t", outputCol="raw").transform(df))
    ours = ml.select("id", "ml", text.remove_stop_words(text.tokenize(F.col("t"))).alias("ours"))
    for row in ours.collect():
        if "\t" not in values[row.id]:
            assert row.ml == row.ours, values[row.id]


def test_match_form(spark):
    df = spark.createDataFrame([("  Alice\t",), ("BOB",)], "t string")
    assert [r[0] for r in df.select(text.match_form(F.col("t"))).collect()] == ["alice", "bob"]
