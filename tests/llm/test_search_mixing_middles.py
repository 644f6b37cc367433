"""Lexical search, source mixing and fill-in-the-middle cuts against plain versions.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from quotewise.llm import fill_in_middle, lexical_search, mixing
from tests.conftest import spark

DOCS = "doc_id long, text string, source string, score long, n string, place int"


def frame(spark, rows):
    """Documents (id, text, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS)


def prose(rng, count):
    return " ".join(rng.choice(["Alpha", "beta,", "(gamma)", "délta", "東京"]) + str(int(rng.paretovariate(0.6)) % 300) for _ in range(count))


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_hand(docs, items, top):
    counts = [(i, collections.Counter(terms_of(text))) for i, text, _ in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    df = collections.Counter(term for _, c in counts for term in c)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for term, k in df.items()}
    found = {}
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        found.update({(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)})
    return found


def test_search_ranks_like_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 40)
    monkeypatch.setattr(lexical_search, "PARTY", 5)
    monkeypatch.setattr(lexical_search, "OWNER_FROM", (0.05, 0.3))
    rng = random.Random(1)
    docs = [(i, prose(rng, rng.choice([1, 20, 90])), "s") for i in range(150)]
    docs += [(150, docs[3][1], "s"), (151, docs[3][1], "s"), (3, docs[3][1], "s"), (152, None, "s"), (153, "", "s"),
             (154, " ,;! ", "s"), (None, docs[3][1], "s"), (155, "beta1 " * 20_000, "s")]
    items = [(k, prose(rng, 12)) for k in range(12)]
    items += [(12, docs[3][1]), (13, None), (14, ""), (15, "unheard of"), (16, "beta1 BETA1 beta1")]
    asked = spark.createDataFrame([*items, items[0], (None, "beta1")], "item_id long, text string")
    got = lexical_search.search(frame(spark, docs), asked, top=7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == best_by_hand(docs, items, 7)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_search_of_and_for_nothing(spark):
    some = spark.createDataFrame([(1, "beta")], "item_id long, text string")
    assert lexical_search.search(frame(spark, []), some).count() == 0
    assert lexical_search.search(frame(spark, [(1, "beta", "s")]), some.limit(0)).count() == 0


def targets_by_hand(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        over = {s for s in names if target[s] > most * sizes[s]} - capped
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("block", [4096, 20])
def test_mix_meets_its_targets_with_whole_copies(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rng = random.Random(2)
    names = ["b", "a", "B", "é", None, "hot", "hot", "hot", "hot", "tiny"]
    docs = [(i, "w " * min(int(rng.paretovariate(1) * 20), 900), names[i % 10]) for i in range(1500) if i % 10 < 9 or i < 30]
    docs += [(1500, None, "hot"), (1501, "", "hollow"), (None, "a b", "hot"), (3, docs[3][1], docs[3][2])]
    got = mixing.mix_sources(frame(spark, docs)).collect()
    assert len(got) == len(docs)
    sizes = collections.Counter()
    for _, text, source in docs:
        sizes[source] += len((text or "").split())
    target = targets_by_hand(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.MOST)
    taken, largest = collections.Counter(), collections.Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
        assert r.copies in (math.floor(r.target / max(r.source_size, 1)), math.ceil(r.target / max(r.source_size, 1))) or not r.size
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)

    again = mixing.mix_sources(frame(spark, docs[::-1]).repartition(7)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.copies)
    assert sorted(map(key, again)) == sorted(map(key, got))


def test_copies_are_expected_equally_often():
    taken = collections.Counter()
    for seed in range(4000):
        rows = [dict(size=size, place=size, whole=0, part=0.3 * size, copies=None) for size in (2, 3, 5, 40)]
        mixing.settle(rows, random.Random(seed))
        assert sum(r["copies"] is None for r in rows) == 1
        taken.update({r["size"]: r["copies"] if r["copies"] is not None else r["part"] / r["size"] for r in rows})
        assert sum(r["size"] * r["copies"] if r["copies"] is not None else r["part"] for r in rows) == pytest.approx(15)
    assert all(count / 4000 == pytest.approx(0.3, abs=0.03) for count in taken.values())


def test_an_empty_mix(spark):
    assert mixing.mix_sources(frame(spark, [])).count() == 0


def middle_by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_cuts_by_hand(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "one", " \n two ", "a <P> b", "<S", "x" * 70_000, "a b " * 50_000, "é\u0085  😀 \x0b東京\x1c"]
    docs = [(i, prose(rng, rng.randrange(40)) + rng.choice(["", " ", "<", "\n"]), "s") for i in range(200)]
    docs += [(200 + i, text, "s") for i, text in enumerate(texts * 12)] + [(None, "no id at all", "s"), docs[5]]
    made = fill_in_middle.fill_in_middle(frame(spark, docs))
    got = made.select("*", fill_in_middle.restore(made.output, made.form).alias("restored")).collect()
    text_of = {i: text for i, text, _ in docs}
    assert len(got) == len(docs) and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == middle_by_hand(r.doc_id, text_of[r.doc_id])
        assert r.restored == (text_of[r.doc_id] or "")
    assert fill_in_middle.fill_in_middle(frame(spark, [])).count() == 0


def test_character_cuts_restore_their_text(spark):
    docs = frame(spark, [(i, "é東 x😀" * i, "s") for i in range(60)])
    made = fill_in_middle.fill_in_middle(docs, percent=100, unit="character")
    got = made.select("doc_id", "n", fill_in_middle.restore(made.output, made.form).alias("text")).collect()
    assert all((r.n, r.text) == (5 * r.doc_id, "é東 x😀" * r.doc_id) for r in got)


@pytest.mark.parametrize("kind,offsets", [
    ("Array", np.arange(0, 3000, 3)), ("Bitmap", np.arange(0, 65_000, 3)), ("Runs", np.arange(5, 65_000)),
    ("Array", np.array([7])), ("Runs", np.arange(60_000, 400_000))])
def test_boundary_sets_find_every_member(kind, offsets):
    found = fill_in_middle.BoundarySet(offsets)
    assert type(found.containers[0]).__name__ == kind and len(found) == len(offsets)
    for rank in {0, len(offsets) // 2, len(offsets) - 1, *range(0, len(offsets), 997)}:
        assert found.select(rank) == offsets[rank]
