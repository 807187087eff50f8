"""Repairs of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from ludora.llm import turn_repair

ORDER = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def plain_repair(turns):
    """Every way to keep, rerole or delete the given turns with up to four insertions, and the best of them."""
    options = []
    for code in turns:
        fault = 3 if code.isupper() else 0
        stay = [("K", fault, code.lower()), ("R", 3 + fault, "u"), ("R", 3 + fault, "a")]
        options.append([("D", 4, "")] + (stay if code != "-" else []))
    best = (10**9, "")
    for chosen in itertools.product(*options):
        written = [(0, "", "")]
        # Between any two edits, nothing or one or two turns are inserted.
        for edit in [*chosen, None]:
            gaps = ["", "u", "a", "ua", "au"]
            written = [(c + 3 * len(g), e + "I" * len(g), r + g) for c, e, r in written for g in gaps]
            if edit:
                written = [(c + edit[1], e + edit[0], r + edit[2]) for c, e, r in written]
            written = [w for w in written if w[0] <= best[0] and re.fullmatch(r"s?(ua)*u?", w[2])]
        best = min([best, *[(c, e) for c, e, r in written if ORDER.fullmatch(r)]])
    return best


def test_auction_finds_the_first_cheapest_repair():
    rng = random.Random(3)
    codes = [""] + ["".join(p) for n in (1, 2) for p in itertools.product("suaxSUAX-", repeat=n)]
    codes += ["".join(rng.choice("suauauaUAx-") for _ in range(rng.randint(3, 5))) for _ in range(60)]
    for code in codes:
        assert turn_repair.cheapest_edits(code) == plain_repair(code), code


def test_long_conversations_take_linear_time():
    cost, audit = turn_repair.cheapest_edits("ua" * 20_000 + "u")
    assert (cost, len(audit), audit.strip("K")) == (3, 40_002, "I")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 2, "assistant", "Hi"), (1, 5, "user", " \t"),
        (2, None, "user", "First?"), (2, 1, None, "Second."), (2, 1, "assistant", None),
        (3, 7, "assistant", "Alone!"),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
        (4, 1, "user", "x" * 2_000_000 + ". "), (4, 2, "assistant", "Short."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = {r.conv_id: r for r in turn_repair.repaired_digests(turns).collect()}
    shown = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert shown == {
        1: (3, 1, 1, 1, 1, 11, "KDKD"),
        2: (0, 1, 0, 0, 2, 7, "KRD"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert found[1].repaired_sha256 == digest("user:Hello.", "assistant:Hi")
    assert found[2].repaired_sha256 == digest("user:First?", "assistant:Second.")
    assert found[3].repaired_sha256 == digest("user:", "assistant:Alone!")
    assert found[4].repaired_sha256 == digest("user:" + "x" * 2_000_000 + ". ", "assistant:Short.")


def test_no_conversations(spark):
    assert turn_repair.repaired_digests(spark.createDataFrame([], SCHEMA)).collect() == []
