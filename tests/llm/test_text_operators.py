"""Text operators against plain versions, on the small tables, the odd ones and made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from brute import (
    WORD, components, counts, longest_repeats, personal_data, span_digest, without_repeated_lines,
)

from seriesmart.llm import jaccard_join, knn_quality, line_dedup, pii, queries, repetition, sharding
from seriesmart.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", None, 0) for i, t in texts], schema)


def texts_of(spark, folder):
    return {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}


def words(n, seed=0):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


# Made-up personal data, none of it real.
PERSONAL = [
    "", None, "a@b.co_x@d.com, e.f@g", "x..y@z-1.a.b.c. end", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 0255.0.0.01",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111", "+1 (988) 555-2485 or +12 3 or +49(0)30.123-456-",
    "é😀 a@b.cd 😀 10.0.0.1", "9" * 5000, "a." * 3000 + "@" + "b." * 3000, "+1" + " " * 3000,
    " ".join(f"u{i}@mail.example" for i in range(1500)),
]


def test_pii_finds_the_plain_kinds(spark, odd_dir):
    texts = dict(enumerate(PERSONAL)) | {100 + i: t for i, t in texts_of(spark, odd_dir).items()}
    found = pii.find_pii(rows(spark, texts.items())).select(
        "doc_id", pii.span_text("pii_plain").alias("s")).collect()
    got = {r["doc_id"]: r["s"] for r in found}
    assert got == {i: ",".join(f"{k}:{a}:{b}" for a, _, k, b in personal_data(t)) for i, t in texts.items()}


def test_pii_query_counts(spark, small_dir):
    texts = texts_of(spark, small_dir)
    for r in queries.pii_spans(spark, small_dir).collect():
        plain = personal_data(texts[r["doc_id"]])
        assert r["base_sha256"] == span_digest(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(s[2] == k for s in plain) for k in ("email", "ip", "card", "phone")]


def test_pii_checks_and_context(spark):
    # The account number is the public example of its format; the others are made up.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now",
             "phone: 555-123-4567", "part 555-123-4567", "SSN 123-45-6789", "x 123-45-6789"]
    found = pii.find_pii(rows(spark, enumerate(texts))).select("doc_id", pii.span_text("pii_spans").alias("s"))
    kinds = [r["s"].split(":")[0] for r in sorted(found.collect())]
    assert kinds == ["iban", "", "local_phone", "", "national_id", ""]


def test_pii_context_covers_lists(spark):
    # All numbers are made up.
    phones = [f"555-765-{i:04}" for i in range(1200)]
    texts = ["SSN 123-45-6789 / 987-65-4321", "phone: 555-123-4567, 555-765-4321", "phones and parts 555-123-4567, 555-765-4321",
             "tel " + ", ".join(phones[:9]) + " and " + phones[9], "fax\n" + "\n".join(phones),
             "SSN 123-45-6789 was replaced, as a much later letter says, by 987-65-4321",
             "555-123-4567, call 555-765-4321 or, if busy, 555-765-4322"]
    found = pii.find_pii(rows(spark, enumerate(texts))).select("doc_id", "pii_spans").collect()
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["pii_spans"]] for r in found}
    assert got == {0: ["123-45-6789", "987-65-4321"], 1: ["555-123-4567", "555-765-4321"], 2: [], 3: phones[:10], 4: phones,
                   5: ["123-45-6789"], 6: ["555-765-4321", "555-765-4322"]}


def test_pii_account_numbers_end_where_they_should(spark):
    # Public examples of the format; the one of country ZZ is made up.
    be, at, gb, zz = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32", "ZZ92 ABCD 1234 5678 90"
    texts = {f"{be} BIC": [be], f"{at} 50 EUR": [at], f"to {be} {at} {gb} NOW": [be, at, gb], f"REF AB12 3456 {be}.": [be],
             "BE68539007547034 BIC": ["BE68539007547034"], f"{be[:-1]}5 BIC": [], f"{zz} EUR": [zz]}
    found = pii.find_pii(rows(spark, enumerate(texts))).select("text", "pii_spans").collect()
    assert {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["pii_spans"] if s["kind"] == "iban"] for r in found} == texts


def test_pii_masking(spark):
    texts = ["mail a@b.co, then 10.0.0.1.", None, "", "é😀 nothing", "+1 (988) 555-2485"]
    masked = {r["doc_id"]: r["text"] for r in pii.mask_pii(rows(spark, enumerate(texts))).collect()}
    assert [masked[i] for i in range(5)] == ["mail <email>, then <ip>.", None, "", "é😀 nothing", "<phone>"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shards_are_even_and_gapless(spark, folder, request):
    folder = request.getfixturevalue(folder)
    result = queries.shard_assignment(spark, folder).toPandas()
    assert len(result) == read_table(spark, folder, "documents").count()
    sizes = result.groupby("shard")["size"].sum().reindex(range(16), fill_value=0)
    assert (abs(sizes - sizes.mean()) <= result["size"].max()).all()
    for _, shard in result.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_shards_split_a_hot_key(spark):
    copies = spark.range(4000).selectExpr("id as doc", "if(id % 3 = 0, 7, hash(id)) as key", "3000000000L as size")
    result = sharding.shard_by_size(copies, "key", "size", "doc", 8).toPandas()
    assert sorted(result["doc"]) == list(range(4000))
    assert result.groupby("shard").size().between(499, 501).all()
    none = sharding.shard_by_size(copies.where("doc < 0"), "key", "size", "doc", 8)
    assert none.count() == 0


def test_repeated_lines(spark):
    draw = random.Random(3)
    lines = [f"line {i} of many" for i in range(40)]
    texts = {i: "\n".join(draw.choices(lines[:12] if i % 2 else lines, k=draw.randrange(1, 25))) for i in range(60)}
    block = "\n".join(lines[:20])
    texts |= {60: None, 61: "", 62: block, 63: "new\n" + block + "\nend", 64: block, 65: "one\ntwo"}
    result = line_dedup.drop_repeated_lines(rows(spark, texts.items())).collect()
    assert {r["doc_id"]: r["text"] for r in result} == without_repeated_lines(texts)
    assert len(result) == len(texts)


def test_repeated_lines_keep_blank_lines_elsewhere(spark):
    texts = {1: "a\n\nb\n\n\nc\nd", 2: "\n\nx\n\na \n b\nc\n\ny\n"}
    result = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(rows(spark, texts.items())).collect()}
    assert result == {1: texts[1], 2: "\n\nx\n\ny\n"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repetition_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = texts_of(spark, folder)
    for r in queries.repetition_rules(spark, folder).collect():
        want = counts(texts[r["doc_id"]])
        assert {k: r[k] for k in want} == want
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_longest_repeats_in_many_texts():
    draw = random.Random(5)
    texts = [[draw.choice("abc") for _ in range(draw.randrange(60))] for _ in range(40)]
    texts += [["x"] * 33, [], ["a", "b"] * 20, ["q"]]
    doc = np.array([i for i, t in enumerate(texts) for _ in t])
    hashes = np.array([hash(w) % 2**63 for t in texts for w in t], np.uint64)
    got = repetition.longest_repeats(doc, hashes)
    assert got.tolist() == [n for t in texts for n in longest_repeats(t)]


def test_good_texts_keep_their_columns(spark):
    good, bad = " ".join(words(200)), "again and " * 100
    docs = rows(spark, [(1, good), (2, bad), (3, None), (4, good)]).withColumnRenamed("lang", "n_words")
    kept = repetition.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, good, "en", None, 0), (4, good, "en", None, 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_near_duplicates_on_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    result = queries.near_duplicate_components(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == components(texts_of(spark, folder))


def test_near_duplicates_at_the_threshold(spark):
    """Short and long texts with edits that put them just above and below the threshold."""
    draw, texts = random.Random(11), {}
    for size in (3, 5, 6, 8, 9, 12, 13, 14, 18, 25, 40, 90, 200, 700):
        base = words(size, size)
        for edits in range(5):
            copy = list(base)
            for _ in range(edits * max(1, size // 90)):
                copy[draw.randrange(size)] = f"new{draw.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy[: len(copy) - (edits % 3)])
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: texts[20].upper(), 1004: "one", 1005: "One"}
    result = jaccard_join.similar_components(rows(spark, texts.items())).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == components(texts)


def test_one_of_each_near_duplicate_group_stays(spark):
    text = " ".join(words(100))
    docs = rows(spark, [(5, text), (2, text + " more"), (9, "other words"), (7, None), (8, None)])
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8, 9]


def test_near_duplicates_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(words(100, seed)) for seed in range(4))
    docs = rows(spark, [(None, a), (None, a + " more"), (None, b), (3, b), (3, b), (3, c), (4, c), (5, d), (5, d),
                        (None, None), (None, None), (6, ""), (6, "")])
    kept = [(r["doc_id"], r["text"]) for r in jaccard_join.drop_near_duplicates(docs).collect()]
    assert sum(i is None and (t or "").startswith(a) for i, t in kept) == 1
    assert sorted(((i or 0, t or "") for i, t in kept if not (t or "").startswith(a))) == sorted(
        [(3, b), (3, c), (5, d), (0, ""), (0, ""), (6, ""), (6, "")])


def test_quality_on_held_out_rows(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, folder, "labels").collect()}
    held = [r for r in queries.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    good = [r["score"] for r in held if labels[r["doc_id"]] == 1]
    poor = [r["score"] for r in held if labels[r["doc_id"]] == 0]
    ranked = np.mean([(g > p) + 0.5 * (g == p) for g in good for p in poor])
    right = np.mean([r["predicted"] == labels[r["doc_id"]] for r in held])
    assert ranked > 0.9 and right > 0.9


def test_quality_of_odd_rows(spark):
    docs = rows(spark, [(1, None), (2, ""), (3, "some words here"), (3, "some words here")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in knn_quality.score_quality(docs, none).collect()] == [0.5] * 4
    one = spark.createDataFrame([(3, 1), (2, None)], "doc_id long, quality int")
    assert all(0 <= r["score"] <= 1 for r in knn_quality.score_quality(docs, one).collect())


def test_empty_tables(spark):
    none = rows(spark, [])
    results = [pii.find_pii(none), line_dedup.drop_repeated_lines(none), repetition.judge_repetition(none),
               jaccard_join.similar_components(none), pii.mask_pii(none)]
    assert all(r.count() == 0 for r in results)


def test_words_match_their_definition():
    from seriesmart.llm.wordscan import SPACE, spans_of, text_slices

    texts = ["a b\tc", None, "", "\x0b\x0c", " é x y ", "z"]
    found = []
    for part in text_slices(pa.array(texts).slice(0), size=3):
        starts, ends, doc = spans_of(part, ~SPACE[part.data])
        found += [(int(part.rows[d]), part.data[a:b].tobytes().decode()) for a, b, d in zip(starts, ends, doc)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in WORD.findall(t or "")]


def test_pii_scores_decide(spark):
    # Made-up credentials and numbers.
    key = "9f3b2c7d1e8a4b6c5d0f"
    texts = {f'token = "{key}"': ["credential"], f"API_KEY: {key}, see": ["credential"], f"commit {key}": [], f"id {key}": [],
             f"token for commit {key}": [], "a token of appreciation_without_digits": [], "secret mail a@b.co": ["email"],
             "phone 555-123-4567": ["local_phone"], "phone part number 555-123-4567": []}
    found = pii.find_pii(rows(spark, enumerate(texts))).select("doc_id", "pii_spans").collect()
    assert [[s["kind"] for s in r["pii_spans"]] for r in sorted(found)] == list(texts.values())
    masked = pii.mask_pii(rows(spark, enumerate(texts))).orderBy("doc_id").first()
    assert masked["text"] == 'token = "<credential>"'


def test_repeated_ids_cost_no_lines(spark):
    shared = "\n".join(f"shared line {i}" for i in range(4))
    texts = [(1, shared), (2, shared + "\nown"), (2, "only\nhere\nin two"), (2, "only\nhere\nin two"), (None, "no\nid\nat all"), (3, None)]
    got = line_dedup.drop_repeated_lines(rows(spark, texts)).select("doc_id", "text", "lines_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, shared, 0), (2, "own", 4), *[(2, "only\nhere\nin two", 0)] * 2, (None, "no\nid\nat all", 0), (3, None, 0)], key=str)


def test_clashing_names_pass_through(spark):
    extra = ["_cuts", "cuts", "doc", "_key", "lines_removed", "pii_spans", "_pii_spans", "c0", "removed", "a.b", "text "]
    text = "mail a@b.co\n" + "\n".join(words(60))
    docs = spark.createDataFrame(
        [(i, t, *extra) for i, t in ((1, text), (2, "x\n" + text))], f"doc_id long, text string, {', '.join(f'`{c}` string' for c in extra)}")
    for result, new in (
        (pii.mask_pii(docs), []), (jaccard_join.drop_near_duplicates(docs), []),
        (pii.find_pii(docs), ["pii_plain", "pii_spans"]), (line_dedup.drop_repeated_lines(docs), ["lines_removed"]),
    ):
        kept = [c for c in docs.columns if c not in new]
        assert result.columns == kept + new
        found = result.collect()
        assert found and all(list(r[2:len(kept)]) == [c for c in extra if c not in new] for r in found)
