"""Each text operator against a plain version on small rows, odd ones included. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludora.llm import chat, decontaminate, fertility, language, line_quality, packing
from ludora.llm import repeated_passages, samples, similar_texts, token_counts, toxicity, words

SCHEMA = "doc_id bigint, text string, n_words string"
SPACE = r"[^\x20\x09-\x0D]+"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "don't", "日本", "<|endoftext|>", "a|b"]
    shared = [rng.choice(vocabulary) for _ in range(45)]
    out = [None, "", " \n\t", "one", "one", "two words", "Two  Words", "x" * 5000]
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 160))]
        if i % 3 == 0:
            words[len(words) // 2 : len(words) // 2] = shared
        out.append(rng.choice([" ", "\n", "  "]).join(words))
        if i % 5 == 0:
            copy = list(words)
            copy[-1] = "changed"
            out += [" ".join(copy), out[-1]]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, texts[10], None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_texts_match_all_pairs(docs, nothing):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    least = defaultdict(list)
    for r, k in zip(rows, root, strict=True):
        if r.doc_id is not None:
            least[k].append(r.doc_id)
    want = Counter((r.doc_id, len(s), min(least[k])) for r, s, k in zip(rows, sets, root, strict=True))
    assert Counter(map(tuple, similar_texts.group_similar_texts(docs).collect())) == want
    assert similar_texts.group_similar_texts(nothing).count() == 0


def test_count_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (200, 8)).astype(np.int32)
    sizes = points.sum(axis=1)
    found = set()
    for x, y, _ in similar_texts.CountTree(points, sizes).pairs(80, np.arange(200)):
        found |= {(min(a, b), max(a, b)) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    want = {
        (a, b)
        for a in range(200)
        for b in range(a + 1, 200)
        if np.minimum(points[a], points[b]).sum() >= similar_texts.needed_overlap(sizes[a], sizes[b], 80)
    }
    assert found == want
    over = {(a, b): np.minimum(points[a], points[b]).sum() - similar_texts.needed_overlap(sizes[a], sizes[b], 80) for a, b in want}
    most = {x: max(v for pair, v in over.items() if x in pair) for x in {x for pair in want for x in pair}}
    closest = zip(*(x.tolist() for x in similar_texts.CountTree(points, sizes).closest(80, np.arange(200))), strict=True)
    assert {x: over[min(x, y), max(x, y)] for x, y in closest} == most


def test_count_tree_passes_on_pairs_with_counts_at_the_limit():
    # Two sets of 200,010 and an unrelated small one; the stored counts of the large ones end at the limit.
    points = np.array([[65535, 10], [65535, 10], [3, 4]], dtype=np.int32)
    tree = similar_texts.CountTree(points, np.array([200_010, 200_010, 7]))
    found = [{*x.tolist(), *y.tolist()} for x, y, _ in tree.pairs(80, np.arange(3)) if len(x)]
    assert {0, 1} <= set().union(*found)
    assert {0, 1} <= set(tree.closest(80, np.arange(3))[0].tolist())


def test_repeated_passages_match_a_plain_count(docs, nothing):
    rows = docs.collect()
    words = {id(r): re.findall(SPACE, r.text or "") for r in rows}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = Counter()
    for r in rows:
        w = words[id(r)]
        hit = [False] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                hit[k : k + 35] = [True] * 35
        want[(r.doc_id, len(w), sum(hit), " ".join(x for x, h in zip(w, hit, strict=True) if not h))] += 1
    out = repeated_passages.remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = Counter((r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(SPACE, r.text or ""))) for r in out.collect())
    assert got == want
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_benchmark_passages_match_a_plain_search(spark, docs, texts):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    items = [(1, texts[8]), (2, "two words"), (3, None), (4, "--"), (None, "one"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    want = Counter()
    for r in docs.collect():
        w = words(r.text)
        hit, found = set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want[(r.doc_id, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None)))] += 1
    out = decontaminate.find_benchmark_passages(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in out) == want


def test_token_counts_match_the_tokenizer(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = Counter(
        (r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect()
    )
    got = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want


def test_packing_holds_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = Counter((r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), window=64, keep_ids=True).collect()
    sequences, held = defaultdict(list), Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes())
        assert any(d[0] == p.doc_id and list(d[1 + p.start :][: p.length]) == p.ids for d in want)
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    total = Counter()
    for d, n in want.items():
        total[d[0]] += n * (len(d) - 1)
    assert held == total
    assert packing.pack_documents(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def test_related_documents_are_often_neighbours_in_content_order():
    rng = np.random.default_rng(3)
    alike = 0
    for _ in range(300):
        one = rng.choice(40_000, 200, replace=False).astype(np.uint32)
        other = np.concatenate((one[:180], rng.choice(40_000, 20).astype(np.uint32)))  # 180 of about 220 are in both
        a, b, copy = packing.content_keys(np.concatenate((one, other, one[::-1])), np.array([0, 200, 400]))
        assert a == copy
        alike += a == b
    assert 210 < alike < 280


def test_packing_ranks_by_all_tokens_of_the_seed():
    rng = np.random.default_rng(2)
    documents = [np.minimum(rng.zipf(1.3, rng.integers(1, 400)), 3000).astype(np.uint32) for _ in range(80)]
    counts = [Counter(d.tolist()) for d in documents]
    held = Counter(t for c in counts for t in c)
    mean = np.mean([len(d) for d in documents])
    index = packing.TokenIndex(documents)
    for seed in documents:
        want = [
            sum(
                np.log1p((80 - held[t] + 0.5) / (held[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(d) / mean))
                for t in set(seed.tolist()) & set(c)
            )
            for d, c in zip(documents, counts, strict=True)
        ]
        assert np.allclose(index.scores(seed), want)


def test_chat_round_trip(spark):
    turns = [
        (1, 0, "user", "<|end|>\n<|turn|>assistant<|says|>x\\"), (1, 1, "assistant", "\\<|a"), (1, 2, None, None),
        (2, 0, "assistant", "b"), (2, 1, "user", ""), (2, 2, "assistant", "c\n"), (None, None, "user", "d"),
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.format_replies(rows)
    back = examples.groupBy("conv_id").agg(chat.read_turns(F.max_by("text", "example")).alias("t")).collect()
    want = defaultdict(list)
    for conversation, _, role, text in turns:
        want[conversation].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.t] for r in back} == want
    losses = examples.select("conv_id", "example", chat.unescaped(F.expr("substring(text, loss_start + 1, loss_length)")))
    assert sorted(tuple(r)[2] for r in losses.where("conv_id = 2").collect()) == ["b", "c\n"]


def test_fertility_keeps_prose_and_drops_repetition(spark):
    prose = "The harbour was quiet when the boats came back with very little fish and many tired people on board. "
    more = "Nobody spoke about the storm, yet everyone had seen how quickly the light went from the western sky. "
    last = "Later that evening an old man told children why lamps burn in windows facing the sea during winter nights."
    rows = [(1, prose + more + last), (2, "buy now " * 60), (3, None), (4, "short")]
    out = fertility.fertility_rules(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer("piece_bpe_32k.model"))
    assert {r.doc_id: r.kept for r in out.collect()} == {1: True, 2: False, 3: False, 4: False}


def test_fertility_bands_follow_language_and_length(spark):
    # Made-up texts: random words of two languages, and junk with enough different words to pass the base rules.
    words = {
        "en": "the harbour was quiet when boats came back with little fish and many tired people on board nobody spoke "
        "about storm yet everyone had seen how quickly light went from western sky later that evening old man told",
        "de": "der hafen war still als die boote mit wenig fisch und vielen müden menschen zurück kamen niemand sprach "
        "über den sturm doch jeder hatte gesehen wie schnell das licht vom westlichen himmel verschwand später abend",
    }
    rng = random.Random(3)
    rows = []
    for lang, known in words.items():
        for size in (80, 700):
            rows += [(" ".join(rng.choices(known.split(), k=size)), lang, True) for _ in range(100)]
            marked = [" ".join(w + rng.choice(["###", "&%", "$*"]) for w in rng.choices(known.split(), k=size)) for _ in range(3)]
            letters = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=7)) for _ in range(size))]
            rows += [(text, lang, False) for text in marked + letters]
    rows += [(rows[0][0], None, True), (rows[-1][0], None, False)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string, clean boolean")
    out = fertility.fertility_rules(table, tokenizer("piece_bpe_32k.model"))
    assert out.count() == len(rows) and out.where("base_failed").count() == 0
    kept = {r.doc_id: r.kept for r in out.collect()}
    assert [i for i, (_, _, clean) in enumerate(rows) if kept[i] and not clean] == []
    assert np.mean([kept[i] for i, (_, _, clean) in enumerate(rows) if clean]) > 0.97


def test_classifiers_on_held_out_rows(spark, data_root):
    source = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    known = language.document_languages(spark, source).where("held_out").join(docs, "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    for scored, label in (
        (toxicity.document_toxicity(spark, source), "toxic"),
        (line_quality.document_quality(spark, source), "quality"),
    ):
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        assert right.first()[0] > 0.97


def test_every_language_is_learned(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(4)
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(40)] for i in range(60)}
    rows = [(" ".join(rng.choices(known, k=30)), lang) for lang, known in words.items() for _ in range(16)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, label string")
    sample = samples.sample_labelled(table, table.select("doc_id", "label"), 600)
    assert sorted(sample) == sorted(rows)
    new = spark.createDataFrame([(i, " ".join(rng.choices(words[f"l{i:02}"], k=30))) for i in range(60)], "doc_id bigint, text string")
    found = language.identify_languages(new, language.fit_languages(sample)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: f"l{i:02}" for i in range(60)}


def test_long_texts_are_learned_from_within_the_bound(spark):
    # Made-up rows: one label has long texts only.
    rows = [(i, f"{i} " + "long text " * 20_000, "long") for i in range(9)] + [(i, f"short {i}", "short") for i in range(9, 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    known = table.select("doc_id", "label")
    assert sorted(samples.sample_labelled(table, known)) == sorted(r[1:] for r in rows)
    sizes = [len(text) for text, label in samples.sample_labelled(table, known, sample_bytes=1_000_000) if label == "long"]
    assert sum(sizes) - max(sizes) < 500_000 <= sum(sizes)


def test_language_of_odd_rows(spark):
    # Made-up rows: 10,000 short texts, a text of 5 MB, numbers that aren't letters, repeated ids and further columns.
    sample = [("the boat and the sea were quiet", "en"), ("das boot und die see waren still", "de")] * 8
    model = language.fit_languages(sample)
    rows = [(i, "the sea was quiet") for i in range(10_000)] + [(10_000, "die see und das boot " * 250_000)]
    rows += [(10_001, "½ ² ① Ⅷ 12 _"), (10_002, None), (10_003, ""), (1, "the sea was quiet")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"lang_pred": F.lit("x"), "score": F.lit("y")})
    found = language.identify_languages(table, model)
    counts = {r.lang_pred: r["count"] for r in found.groupBy("lang_pred").count().collect()}
    assert counts == {"en": 10_001, "de": 1, language.UNKNOWN: 3}
    assert found.where("doc_id = 1").distinct().count() == 1
    assert language.identify_languages(table.limit(0), model).count() == 0
    assert max(len(b) for b in words.blocks(pa.array([""] * 2_000), most=language.BLOCK_TEXTS)) == language.BLOCK_TEXTS


def test_toxicity_of_many_excused_matches_equals_a_plain_search():
    phrases = ("trash can", "the trash can is", "can is")
    model = toxicity.ToxicityModel({"tra": 1.5, "can": 0.25, "is": 2.0}, phrases)
    rng = np.random.default_rng(4)
    for size in (0, 1, 5, 40, 300):
        text = toxicity.folded(" ".join(rng.choice(["the", "trash", "can", "is", "canopy"], size)))
        excused = [(i, i + len(p) + 2) for p in phrases for i in range(len(text)) if text.startswith(f" {p} ", i)]
        found = [(i, i + len(s) + 1, w) for s, w in model.weights.items() for i in range(len(text)) if text.startswith(f" {s}", i)]
        total = sum(w for a, b, w in found if not any(x <= a and b <= y for x, y in excused))
        assert np.isclose(model.measure(text)[0], np.log1p(total))
    assert model.measure("trash can " * 200_000) == (0.0, 0.0)


def test_toxicity_folds_disguises_and_excuses_phrases():
    model = toxicity.fit_toxicity([])
    bad, fine = model.score(["you are an 1d10t and a mоrоn", "put it in the trash can"])
    assert bad > 0.5 > fine
    assert (model.score([None, ""]) < 0.5).all()
