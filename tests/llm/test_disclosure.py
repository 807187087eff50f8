"""Personal data against plain patterns, and words that give it away. All names and numbers are made up for the tests."""

import hashlib
import random
import re

from ludora.llm.disclosure import document_disclosures, personal_data, sanitise

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: plain_card(re.sub("[ -]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]
SCHEMA = "doc_id bigint, text string, spans string"


def plain_card(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return 12 <= len(digits) <= 19 and total % 10 == 0


def plain_data(text):
    found = [(*m.span(), k) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_equal_plain_ones():
    rng = random.Random(6)
    pieces = ["a.b", "@", "@", ".", "x-1", "_", "é", " ", "+", "4111 1111-1111 1111", "10.0.0.255", "256.1", "(0)", "12", "7", "-"]
    for _ in range(6000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert personal_data(text) == plain_data(text), text
    for n in range(3000):
        text = f"{rng.randrange(10**rng.randint(11, 20))}"
        assert personal_data(text) == plain_data(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 1_000_000, "+1 " * 700_000):
        personal_data(text)


def test_words_that_disclose_an_entity_go(spark):
    rng = random.Random(2)
    common = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]

    def say(n):
        return " ".join(rng.choice(common) for _ in range(n))

    rows = [(i, f"{say(9)} Brandt {say(1)} ivo@mail.example {say(9)}", None) for i in range(6)]
    rows += [(10, f"{say(5)} Brandt {say(30)}", None)]  # doesn't mention the entity
    rows += [(20 + i, say(60), "clash") for i in range(40)]
    copy = f"{say(9)} Copied text beside eva@mail.example and {say(9)}"
    rows += [(100 + i, copy, None) for i in range(8)] + [(100, copy, None)]
    rows += [(200, None, None), (201, "", None), (None, "from 10.0.0.1.", None), (202, "x" * 1_500_000 + " 10.0.0.1", None)]
    rows += [(300 + i, f"{say(9)} Otto {say(1)} +1 (377) 555-0271 {say(9)}", None) for i in range(4)]
    rows += [(400 + i, f"{say(3)} Otto {say(3)}", None) for i in range(12)]
    found = sanitise(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    shown = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        given = text or ""
        kinds = [s.kind for s in shown[i].spans]
        words = [given[s.start : s.end] for s in shown[i].spans if s.kind == "word"]
        assert [k for k in kinds if k != "word"] == [["email", "ip", "card", "phone"][s[2]] for s in plain_data(given[-3000:])]
        if i is not None and i < 6:
            assert "Brandt" in words and "Brandt" not in shown[i].text and "[email]" in shown[i].text
        elif i is not None and 300 <= i < 400:
            assert "Otto" in words and "[Name]" in shown[i].text and "[phone]" in shown[i].text
        elif not kinds:
            assert shown[i].text == given
        else:
            assert not words
    assert shown[None].text == "from [ip]."


def test_no_documents(spark):
    assert sanitise(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_of_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = document_disclosures(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_data(texts[r.doc_id] or "")
        listed = ",".join(f"{['email', 'ip', 'card', 'phone'][k]}:{a}:{b}" for a, b, k in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[2] == k for s in spans) for k in range(4))
