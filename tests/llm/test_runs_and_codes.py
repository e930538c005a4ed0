"""Repeated stretches, nearly equal fingerprints and vector codes, against plain versions that try everything."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from agora.llm import runs, simhash, vector_codes

CLASHING = "doc_id long, text string, id string, runs string, collapsed string, fingerprint string, component_id string, key string"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "a", None, "b", None, "c", "d") for k, t in rows], CLASHING)


def all_runs(words):
    """Every run, found by trying each period at each place."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                out.append((i, len(part), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.choice([1, 3, 6])):
            letters, n = rng.choice([1, 2, 3, 5]), rng.choice([0, 1, 5, 20, 60, 120])
            words = [rng.randrange(letters) for _ in range(n)]
            if n > 8:
                start, period, length = rng.randrange(n), rng.randrange(1, n // 4), rng.randrange(n)
                for k in range(start + period, min(n, start + length)):
                    words[k] = words[k - period]
            texts.append(words)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        found = runs.find_runs(np.array(sum(texts, []), np.int64), bounds)
        assert [tuple(r) for r in found.tolist()] == [(b + s, n, q) for b, t in zip(bounds, texts) for s, n, q in all_runs(t)]


def test_collapsed_texts_and_digests(spark):
    rows = [(1, "a b c a b c a b c a b c a d"), (2, None), (3, ""), (4, " \n"), (5, "x y x y"), (6, "no " * 50_000),
            (7, "One one one one one one one"), (None, "z z z z z z"), (1, "z z z z z z")]
    found = runs.periodic_runs(documents(spark, rows)).collect()
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found] == [
        (1, 14, [(0, 13, 3)], "a b c d"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 3, [], "x y x y"),
        (6, 50_000, [(0, 50_000, 1)], "no"), (7, 7, [(1, 6, 1)], "One one"), (None, 6, [(0, 6, 1)], "z"), (1, 6, [(0, 6, 1)], "z")]
    report = runs.run_digests(documents(spark, rows[:2])).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert [tuple(r) for r in report] == [(1, 1, 0, 13, 3, 4333, sha("0,13,3\n"), sha("a b c d")),
                                          (2, 0, None, None, None, None, sha(""), sha(""))]
    assert runs.run_digests(documents(spark, [])).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id reachable over pairs that differ in three bits at most, by comparing all pairs."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    name, before = np.arange(len(ids)), None
    while before is None or (name != before).any():
        before, name = name, np.array([name[row].min() for row in linked])
    return {i: ids[n] for i, n in zip(ids, name)}


def test_similar_fingerprints_match_all_pairs(spark):
    rng = random.Random(2)
    rows = [(900, None), (901, ""), (902, "two words"), (903, "TWO words"), (904, "w " * 60_000), (905, "ÉtÉ x y z")]
    for k in range(0, 300, 3):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 400]))]
        rows += [(k, " ".join(words)), (k + 1, " ".join(words[:-1] + ["other"])), (k + 2, "  ".join(words))]
    found = simhash.near_duplicates(documents(spark, rows + rows[:9] + [(None, "no key")])).distinct().collect()
    prints = {k: fingerprint(t) for k, t in rows}
    group = components(prints)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {k: (f"{v:016x}", group[k]) for k, v in prints.items()}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("short", [1000, 5])
def test_crowds_of_fingerprints_match_all_pairs(spark, monkeypatch, short):
    monkeypatch.setattr(simhash, "SHORT_LIST", short)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(3):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << k for k in rng.sample(range(64), rng.choice([1, 2, 3, 4, 6]))) for _ in range(200)}
    prints = dict(enumerate(sorted(values)))
    signed = [(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()]
    monkeypatch.setattr(simhash, "simhash", lambda *_: spark.createDataFrame(signed, "id long, fingerprint long"))
    found = simhash.near_duplicates(documents(spark, [])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(prints)


def test_near_segments_share_codewords():
    rng, table = random.Random(4), simhash._corrections()
    words = np.array([rng.getrandbits(23) for _ in range(3000)])
    for bits in range(3):
        others = np.array([w ^ sum(1 << k for k in rng.sample(range(23), bits)) for w in words.tolist()])
        a, b = simhash.segment_keys(words, table), simhash.segment_keys(others, table)
        assert ((a[:, :, None] == b[:, None]) & (a >= 0)[:, :, None]).any((1, 2)).all()
        assert bits == 2 or (a == b[:, :1]).any(1).all()


def plain_codes(rows):
    rows = sorted((k, label, [math.floor(256 * x) for x in v]) for k, v, label in rows)
    vectors = np.array([r[2] for r in rows]).reshape(len(rows), 16, -1)
    books = vectors[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((vectors[:, :, None] - books) ** 2).sum(3)
        code = apart.argmin(2)
        for part, entry in ([] if last else np.ndindex(books.shape[:2])):
            members = vectors[code[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    return {r[0]: (bytes(c.tolist()), e) for r, c, e in zip(rows, code, apart.min(2).sum(1).tolist())}, books


@pytest.mark.parametrize("n", [3, 64, 700])
def test_codes_match_plain_rounds(spark, n):
    rng = random.Random(n)
    # Whole 64ths, so that equal distances occur.
    rows = [(7 * k, [rng.randrange(-12, 12) / 64 for _ in range(32)], rng.choice([None, 1, 2])) for k in range(n)]
    odd = [(9001, None, 1), (9002, [None] * 32, 1), (9003, [math.nan] + [0.0] * 31, 1), (9004, [math.inf] * 32, 2), (9005, [], 1), (9006, [0.5], 1),
           (None, [0.0] * 32, 1)]
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, schema).selectExpr("*", "'x' as code", "'y' as id"))
    want, want_books = plain_codes(rows)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert (books == want_books).all()
    assert vector_codes.code_report(spark.createDataFrame(odd[:5], schema)).count() == 0


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(0, 9, (500, 4)) + centre for centre in rng.normal(0, 900, (16, 4))]).round()
    history = [points[::500].copy()]
    code, other, since = np.zeros(len(points), np.uint8), np.full(len(points), -1, np.float32), np.zeros(len(points), np.uint8)
    compared = []
    for _ in range(4):
        compared.append(vector_codes.reassign(points, code, other, since, np.array(history)))
        assert (code == vector_codes.nearest(points, history[-1])[0]).all()
        history.append(np.array([points[code == k].mean(0).round() for k in range(16)]))
    assert compared[0] == len(points) and sum(compared[1:]) < len(points) / 10
