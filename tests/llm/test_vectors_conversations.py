"""Embedding and conversation operators against brute-force versions over small invented rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from bazaar.llm import conversation_trie, vector_duplicates, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int, id string, ball int, vector string"
CONVERSATIONS = "conv_id long, turn long, role string, text string, path string, key int"


def saved(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def invented_vectors():
    """Random directions, a dense group, copies at many angles, ties, and vectors without a direction."""
    pick = np.random.default_rng(5)
    base = pick.normal(size=(1500, 16))
    near = [base[i % 40] + pick.normal(size=16) * 0.03 * (i % 12) for i in range(400)]
    dense = [base[0] * (1 + i % 3) + pick.normal(size=16) * 0.02 for i in range(300)]
    rows = [[float(x) for x in v] for v in [*base, *near, *dense, base[7], base[7]]]
    odd = [None, [], [0.0] * 16, [1.0] * 15, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    labels = [i % 3 if i % 50 else None for i in range(len(rows))] + [1] * len(odd)
    return [(i, v, label, "x", 1, "y") for i, (v, label) in enumerate(zip(rows + odd, labels))]


def directions(rows):
    ok = [(i, np.float32(v).astype(float), label) for i, v, label, *_ in rows
          if label is not None and v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    return np.array([i for i, *_ in ok]), np.array([v / np.linalg.norm(v) for _, v, _ in ok]), np.array([label for *_, label in ok])


def test_near_duplicate_vectors(spark, tmp_path):
    rows = invented_vectors()
    got = {r["vec_id"]: r for r in vector_duplicates.duplicate_vectors(spark, saved(spark, tmp_path, "embeddings", rows, EMBEDDINGS)).collect()}
    ids, unit, labels = directions(rows)
    alike = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    assert len(got) == len(rows)
    links = np.array([got[i]["n_links"] for i in ids])
    assert (links <= alike.sum(axis=1)).all() and links.sum() >= 0.9 * alike.sum() > 1000
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in set(got) - set(ids.tolist()))
    for a, b in zip(*np.nonzero(unit @ unit.T >= 0.99)):
        if labels[a] == labels[b]:
            assert got[ids[a]]["component_id"] == got[ids[b]]["component_id"]


def test_balls_lose_no_link(spark):
    """With so few vectors that all serve as pivots, every link is found."""
    rows = [r for r in invented_vectors() if r[0] % 3 == 0 or r[0] > 1950]
    vectors = spark.createDataFrame([(r[0], r[2], r[1]) for r in rows + rows[:5]], "id long, label int, vector array<float>")
    got = {r["id"]: r["n_links"] for r in vector_duplicates.near_duplicates(vectors).collect()}
    ids, unit, labels = directions(rows)
    alike = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert [got[i] for i in ids] == (alike.sum(axis=1) - 1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "", 0, "")], [(1, [1.0, 2.0], 0, "", 0, "")] * 2])
def test_tables_without_spread(spark, tmp_path, rows):
    root = saved(spark, tmp_path, "embeddings", rows, EMBEDDINGS)
    assert whitening.whitened_embeddings(spark, root).count() == 0
    assert [tuple(r) for r in vector_duplicates.duplicate_vectors(spark, root).collect()] == ([(1, 0, 1, True)] if rows else [])


def test_whitened_embeddings(spark, tmp_path):
    rows = invented_vectors()
    got = whitening.whitened_embeddings(spark, saved(spark, tmp_path, "embeddings", rows, EMBEDDINGS)).toPandas()
    kept = [(i, v) for i, v, *_ in rows if v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v)]
    grid = np.floor(64 * np.float32([v for _, v in kept]).astype(float)).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = grid - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in kept]].to_numpy()
    signs = np.sign((white * expected).sum(axis=0))
    assert len(got) == n * 16 and np.allclose(white * signs, expected, atol=1e-8)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}
    assert got.groupby("vec_id").deviation.first().loc[[i for i, _ in kept]].tolist() == ((n * grid - sums) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 0, 0], [0, 0, 0], [3, 1 + 1e-9, 1, 0.5], [1e6, 1, 1e-3], [2, -1, -3]])
def test_leading_components(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    for basis in (np.eye(len(values)), turn):
        square = basis @ np.diag(np.float64(values)) @ basis.T
        found, axes = whitening.leading_components((square + square.T) / 2, len(values))
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(1, *np.abs(values)))
        assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
        assert whitening.count_above(square, 0.7) == sum(v > 0.7 for v in values)


def test_fat_search_finds_every_exit():
    """Inserted one by one in any order, random paths give the nodes that plain prefixes give."""
    pick = np.random.default_rng(3)
    for _ in range(60):
        trie, members = conversation_trie.ZFastTrie(), defaultdict(list)
        for number in pick.permutation(40).tolist():
            path = [conversation_trie.ROOT]
            for step in pick.choice(2, size=pick.integers(0, 20), p=[0.9, 0.1]):
                path.append(hashlib.md5(path[-1] + bytes([step])).digest())
            trie.insert(path, number, 1)
            for depth, key in enumerate(path):
                members[depth, key].append((number, len(path) - 1 > depth))
        assert sorted(trie.expanded()) == sorted((d, k, min(m)[0], len(m), any(longer for _, longer in m)) for (d, k), m in members.items())


def test_conversation_prefixes(spark, tmp_path):
    # Made-up chat turns: shared openings, nulls, repeated rows, a long conversation and one without an id.
    said = ["hello there", "hi", None, "", "what is\tnew", "été ß"]
    turns = [(c, t if (c + t) % 9 else None, "user" if t % 2 == 0 else None, said[(c % 4 * (t > 1) + t) % 6], "p", 1) for c in range(0, 64) for t in range(c % 7)]
    turns += [turns[5], turns[9], (None, 0, "user", "lost", "p", 1)] + [(100, t, "user", f"turn {t}", "p", 1) for t in range(300)]
    got = conversation_trie.conversation_prefixes(spark, saved(spark, tmp_path, "conversations", turns, CONVERSATIONS)).collect()

    own = defaultdict(list)
    for c, t, role, text, *_ in turns:
        role, text = role or "", text or ""
        own[c].append((t is not None, t, role, hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest(), text))
    own.pop(None)
    whole = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        whole[c] = tuple((r, x) for *_, r, _, x in sorted(own.get(c - c % 20, []))[:h] + sorted(own[c])[h:])
    members = defaultdict(list)
    for c, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    expected = []
    for at, convs in members.items():
        below = [p for p in members if p[:len(at)] == at]
        words = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ended = ",".join(map(str, sorted(c for c in convs if whole[c] == at)))
        leaves = sum(all(whole[c] == p for c in members[p]) for p in below)
        expected.append((min(convs), len(at), min(members[at[:-1]]) if at else None, len(convs), sum(len(p) == len(at) + 1 for p in below),
                         leaves, words, hashlib.sha256(ended.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_conversations_without_rows_or_turns(spark, tmp_path):
    assert conversation_trie.conversation_prefixes(spark, saved(spark, tmp_path, "conversations", [], CONVERSATIONS)).count() == 0
    bare = spark.createDataFrame([(3, None), (12, [])], "conv_id long, turns array<struct<digest:binary, words:long>>")
    assert [tuple(r) for r in conversation_trie.prefix_trie(bare).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
