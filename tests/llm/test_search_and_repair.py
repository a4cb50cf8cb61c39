"""Licence scans, word search and conversation repair against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache

from seriesmart.llm import queries
from seriesmart.llm.conversation_repair import repair_conversations
from seriesmart.llm.lexical_search import search_documents
from seriesmart.llm.license_scan import PHRASES, scan_licenses
from seriesmart.llm.tables import read_table


def words(text):
    """Runs of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrase_places(text):
    found, own = words(text), []
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        own += [(i, label) for i in range(len(found)) if found[i:i + len(phrase)] == phrase]
    return len(found), sorted(own)


# Licence lines made up for the test.
LICENSED = [
    None, "", " \n!", "cc-by cc by, CC\nBy all rights reserved all rights reserved", "by cc", "general general public license",
    "ALL RIGHTS RESERVEDÉ all rights reserved é", "Released under the MIT License", "released under the bsd license",
    "x " * 5000 + "licensed under the apache license, version 2.0", "general public license " * 3000,
]


def test_license_phrases(spark, odd_dir):
    texts = [(None, t) for t in LICENSED] + [(0, t) for t in LICENSED] + [(1, "cc by")] * 3
    found = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = Counter((r["doc_id"], r["n_words"], tuple((p["word"], p["label"]) for p in r["places"])) for r in found)
    assert got == Counter((i, n, tuple(p)) for i, t in texts for n, p in [phrase_places(t)])

    docs = read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()
    got = Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
                  for r in queries.license_labels(spark, odd_dir).collect())
    plain = Counter()
    for d in docs:
        n, places = phrase_places(d["text"])
        plain[d["doc_id"], n, len(places), *((places[0][0], places[-1][0]) if places else (None, None)),
              ",".join(sorted({label for _, label in places}))] += 1
    assert got == plain


def test_license_notices_equal_a_scan_of_all_blocks(spark):
    # Sentences made of a notice's words, some lost, among others.
    draw = random.Random(5)
    notices = [("long", " ".join(f"w{i}" for i in range(20))), ("short", "w1 w2 mine")]
    texts = []
    for _ in range(150):
        base = draw.choice(notices)[1].split()
        kept = [w for w in base if draw.random() < 0.93]
        texts.append(" ".join([f"x{draw.randrange(9)}" for _ in range(draw.randrange(40))] + kept + ["w3", "mine"]))
    expected = {}
    for n, text in enumerate(texts):
        found = words(text)
        for label, notice in notices:
            wanted = set(notice.split())
            half = 1 << (len(notice.split()) - 1).bit_length()
            best = max(len(wanted & set(found[at:at + 2 * half])) for at in range(0, len(found), half)) / len(wanted)
            if best >= 0.9:
                expected[n, label] = best
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], x["label"]): x["containment"] for r in scan_licenses(docs, notices=notices).collect() for x in r["notices"]}
    assert got == expected and {label for _, label in got} == {"long", "short"}


def ranked(docs, items, k=10):
    """(item, rank, doc, score) from every document's whole score."""
    held = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (
                10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text)) if c[w]), i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return Counter(out)


def test_search_equals_brute_force(spark, small_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, small_dir, "documents").collect()]
    items = [(r["item_id"], r["text"]) for r in read_table(spark, small_dir, "benchmark").collect()]
    assert Counter(map(tuple, queries.benchmark_matches(spark, small_dir).collect())) == ranked(docs, items)


def test_search_of_odd_rows(spark):
    draw = random.Random(1)
    # Many equal texts, so that scores tie; one null id; very common and very rare terms.
    texts = [" ".join(["the"] + [f"t{int(draw.paretovariate(0.7))}" for _ in range(draw.randrange(6))]) for _ in range(400)]
    docs = [*enumerate(texts), *enumerate(texts[:50]), (None, "t1 rare"), (7, None), (8, ""), (9, "rare É " * 3000)]
    items = [(0, "the t1 t2"), (1, "RARE"), (2, None), (3, ""), (None, "t3 the É"), (5, "absent"), (6, "t1 t1 t4 t5")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
              spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, search_documents(*frames).collect())) == ranked(docs, items)
    assert search_documents(frames[0].limit(0), frames[1]).count() == 0
    assert search_documents(frames[0], frames[1].limit(0)).count() == 0


def cheapest(rows):
    """Faults, cost, audit and messages of the best repair, by comparing all of them."""
    due, name = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    faults, seen = [], set()
    for _, role, text in rows:
        inked = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def go(i, said, inserted):
        ways = [(0, "", ())] if i == len(rows) and said in ("", "a") else []

        def add(cost, letter, message, rest):
            if rest:
                ways.append((cost + rest[0], letter + rest[1], message + rest[2]))

        if inserted < 2:
            add(5, "I", ((name[due[said]], ""),), go(i, due[said], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), go(i + 1, said, 0))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] == due[said] or (said, role[:1]) == ("", "s"):
                    add(extra, "K", ((role, text),), go(i + 1, role[:1], 0))
                add(extra + 1, "R", ((name[due[said]], text),), go(i + 1, due[said], 0))
        return min(ways, key=lambda w: w[:2]) if ways else None

    return tuple(map(faults.count, ("blank", "duplicate", "truncated"))), *go(0, "", 0)


def test_repairs_are_the_cheapest_and_least(spark):
    # Chat turns made up for the test, damaged in every way.
    draw = random.Random(3)
    rows = []
    for conv in [None, *range(400)]:
        for turn in sorted(draw.sample(range(40), draw.choice([1, 2, 3, 5, 8, 13, 21]))):
            rows.append((conv, turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                         draw.choice(["Hi.", "Well?", "cut", " \n", f"Turn {turn}.", f"Turn {turn}.", "É! "])))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in repair_conversations(frame.repartition(3).withColumnRenamed("role", "rows"), role="rows").collect()}
    assert len(got) == 401
    for conv, r in got.items():
        own = [x[1:] for x in rows if x[0] == conv]
        faults, cost, audit, messages = cheapest(own)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert (r["blank"], r["duplicate"], r["truncated"]) == faults
        assert (r["cost"], r["audit"], tuple(map(tuple, r["repaired"]))) == (cost, audit, messages)
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r["gaps"] == own[-1][0] - own[0][0] + 1 - len(own)


def test_repair_of_odd_rows(spark):
    # Made-up chat turns: nulls everywhere, a repeated turn, one long conversation.
    schema = "conv_id long, turn long, role string, text string, rows int"
    long = [(3, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.", 0) for i in range(6000)]
    rows = [(1, None, None, None, 0), (2, None, "user", "Hi.", 0), (2, 1, "user", None, 0), (2, 1, None, "Yes.", 0), *long]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["audit"], got[1]["repaired"]) == (0, 1, "D", [])
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"]) == (0, 1, "KRD")
    assert (got[3]["cost"], got[3]["audit"], len(got[3]["repaired"])) == (0, "K" * 6000, 6000)
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
