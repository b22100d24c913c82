"""Groups of near-duplicates against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from fallwatch.llm import near_duplicates as near


def _set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _expected(rows):
    sets, root = {i: _set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_match_brute_force(spark):
    # Made-up texts: originals, copies, copies changed step by step, shared passages and odd cases.
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d", "A b c\td"]
    passage = [word() for _ in range(60)]
    for _ in range(25):
        text = [word() for _ in range(rng.choice([8, 30, 120, 500]))]
        texts.append(" ".join(text))
        texts.append(" ".join(text + passage))
        for _ in range(rng.randrange(9)):
            text = list(text)
            for _ in range(rng.choice([0, 1, max(1, len(text) // 60)])):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text).upper())
    rows = list(enumerate(texts, start=5))
    rng.shuffle(rows)
    extra = [(None, "one", "x"), rows[0] + ("x",)]
    docs = spark.createDataFrame([r + ("x",) for r in rows] + extra, "doc_id long, text string, component_id string")
    got = near.group_near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    want = _expected(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 30
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.component_id == r.doc_id)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(7, 7), (3, 1)], "a long, b long")
    got = {r.doc_id: r.component_id for r in near.connected_components(links).collect()}
    assert got == {k: 100 for k in range(101, 161)} | {3: 1}


def test_empty_table(spark):
    assert near.drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
