"""Corpus operators against brute-force versions and round trips over small invented texts."""

import collections
import hashlib
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import bpe, contamination, language_model, near_duplicates, packing, quality, secrets, toxicity, web_archive

WORDS = ["alder", "brook", "cedar", "delta", "ember", "fjord", "grove", "haven", "iris", "jade", "knoll", "lumen", "été", "ß", "of", "the"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "y", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: long ones, copies, near copies, shared passages, null, empty and repeated rows."""
    passage = prose(99, 90)
    texts = [prose(i, 120) for i in range(12)]
    texts += [texts[0], texts[1] + " tail", passage, prose(50, 80) + "\n" + passage, passage + " " + passage, None, "", "one", "A b", "x" * 1500]
    return [*enumerate(texts), (3, texts[3]), (None, "no id here at all, of the")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", -1) for i, t in rows], "doc_id long, text string, lang string, source string, runs int")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_phrases_and_proximity(spark, docs, rows):
    items = [(7, rows[2][1][40:300]), (8, "alder"), (9, None), (None, rows[14][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for doc_id, text in rows:
        words, hit, found = word.findall(lowered(text)), set(), set()
        for item, passage in items:
            phrase = word.findall(lowered(passage))
            size = min(13, len(phrase))
            for s in range(len(phrase) - size + 1 if size else 0):
                for p in range(len(words) - size + 1):
                    if words[p:p + size] == phrase[s:s + size]:
                        hit.update(range(p, p + size))
                        found |= {item} - {None}
        listed = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(found), listed, len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert collected(contamination.benchmark_overlap(docs, benchmark)) == sorted(expected, key=repr)
    segment = contamination.Segment.of(pa.array([1, 2]), pa.array(["a b c d a", "b x x c"]))
    near = lambda *terms, within: segment.near(segment.lookup(pa.array([t.encode() for t in terms])), within).tolist()
    assert near("a", "c", within=3) == [0, 2] and near("b", "c", within=2) == [1] and near("a", "x", within=9) == []


def test_proximity_over_the_stored_index(spark, docs, rows):
    items = [(1, "Brook alder"), (2, "cedar delta cedar"), (3, "alder nowhere"), (4, None), (None, "iris")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for doc_id, text in rows:
        words = word.findall(lowered(text))
        for item, near in items:
            wanted = collections.Counter(word.findall(lowered(near)))
            begins = [p for p, w in enumerate(words) if w in wanted and wanted <= collections.Counter(words[p:p + 9])]
            expected += [(doc_id, item, begins)] if begins else []
    assert {item for _, item, _ in expected} == {1, 2, None}
    found = contamination.benchmark_proximity(docs, spark.createDataFrame(items, "item_id long, text string"), within=9)
    assert collected(found) == sorted(expected, key=repr)


def test_toxicity_learns_from_labels(spark):
    """The insults are invented words."""
    texts = [(i, prose(i, 40) + (f" {random.Random(i).choice(['grobnik', 'snarfel'])} here" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (9_999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts] + [(1, None)], "doc_id long, toxic int")
    score = toxicity.toxicity(F.col("text"), *toxicity.train(docs, labels))
    found = {r.doc_id: r.score for r in docs.select("doc_id", score.alias("score")).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i, _ in texts) and found[9_999] < toxicity.THRESHOLD


def test_secrets_and_redaction(spark):
    """The credentials are made up for this test."""
    pick = random.Random(4)
    random_string = lambda: "".join(pick.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(32))
    texts = [f'é api_key = "{random_string()}" then token: short and {prose(i, 5)} the_quite_ordinary_identifier_{i}' for i in range(80)]
    alone = random_string()
    texts += [f"see {alone} now", "AKIA" + "B" * 16 + " 0123456789abcdef0", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    assert all(found[i].n_assign == 1 and "random" not in found[i].spans for i in range(80))
    assert found[80].spans == "random:4:36" and found[81].spans == "access:0:20,hex:21:38" and found[82].spans == ""
    clean = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert clean[80] == "see <secret> now" and clean[81] == "<secret> <secret>" and clean[82] is None


def test_unknown_keys_of_every_alphabet(spark):
    """The keys are made up for this test."""
    pick = random.Random(6)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    before = ["", "ghp_", "client_credential=", "aws_secret_access_id=", "/services/hooks/incoming/"]
    keys = [(start, "".join(pick.choice(chars) for _ in range(36)))
            for chars in (upper + lower + digits, upper + lower + digits + "+/", upper + digits, lower + digits) for start in before for _ in range(5)]
    plain = ["/static/images/thumbnails/overview", "getElementsByClassName", "MAX_CONNECTION_RETRIES=100", "2024-01-15_customer_report"]
    texts = [f"see {start}{key} now" for start, key in keys] + [f"see {name} now" for name in plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    for i, (start, key) in enumerate(keys):
        assert "<secret>" in clean[i] and not any(key[p:p + 6] in clean[i] for p in range(31)), texts[i]
        assert len(start) < 5 or clean[i].startswith(f"see {start[:8]}"), texts[i]
    assert [clean[len(keys) + i] for i in range(len(plain))] == texts[len(keys):]


def test_keys_beside_known_secrets(spark):
    """The credentials are made up for this test."""
    known, key = "AKIA" + "Q7" * 8, "wJbHkUtnFq3Zp9XvT5mRcE2sLd8YgN4aKoVi6QyB"
    texts = [f"é {known}/{key} now", f"é {key}/{known}/{key}", f"{known}/short", f"{known}/ordinary/folder/names"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.secret_spans(docs).collect()}
    assert found == {0: "access:2:22,random:23:63", 1: "random:2:42,access:43:63,random:64:104", 2: "access:0:20", 3: "access:0:20"}


def test_near_duplicates(docs, rows):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
    expected = sorted(((r[0], len(s), least(g)) for r, s, g in zip(rows, sets, group)), key=repr)
    assert collected(near_duplicates.near_duplicate_classes(docs)) == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({g for g, s in zip(group, sets) if s}) + 2


def test_archives(spark, tmp_path):
    pages = [(1, "u", "ä" * 80), (2, "u\n", "ä" * 80), (3, None, "short"), (4, "v", "short"), (5, "w", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = web_archive.write_archives(table, str(tmp_path / "packages"), str(tmp_path / "manifest"))
    payload = lambda html: (html or "").encode()
    assert collected(web_archive.read_archives(paths)) == sorted(
        ((i, len(payload(h)), hashlib.sha256(payload(h)).hexdigest(), "revisit" if i == 2 else "response", 1 if i == 2 else None) for i, _, h in pages), key=repr)
    with pa.OSFile(paths.first().path) as file, zipfile.ZipFile(paths.first().path) as known:
        for name, (offset, size) in web_archive.members(file).items():
            assert file.read_at(size, offset) == known.read(name)


def test_packing(spark, docs, rows):
    lengths = [random.Random(i).randint(1, 50) for i in range(300)]
    free, expected = [], 0
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(free) if room >= n]
        best = min(fits, key=lambda i: free[i], default=None)
        if best is None:
            free.append(50 - n)
        else:
            free[best] -= n
    found = packing.pack(lengths, 50)
    assert sorted(i for s in found for i in s) == list(range(300)) and all(sum(lengths[i] for i in s) <= 50 for s in found)
    assert sorted(50 - sum(lengths[i] for i in s) for s in found) == sorted(free)


def test_packed_rows_give_every_document_back(spark, rows, tmp_path):
    long = [(100, " " * 1_000_000 + "a"), (101, "word " * 3000)]
    stored = packing.packed(spark.createDataFrame([*rows, *long], "doc_id long, text string"), str(tmp_path / "rows"))
    decode, parts = bpe.Encoder(bpe.read_ranks()).tokens, collections.defaultdict(list)
    for r in stored.collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        for segment, a, b in zip(r.segments, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts[segment.row, segment.doc_id].append((segment.first_token, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    found = []
    for (_, doc_id), pieces in parts.items():
        ids = [i for _, piece in sorted(pieces) for i in piece]
        assert ids.pop() == len(decode)
        found.append((doc_id, b"".join(decode[i] for i in ids).decode()))
    assert sorted(found, key=repr) == sorted(((i, t or "") for i, t in [*rows, *long]), key=repr)


def test_byte_pair_encoding(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    for text in [*(t or "" for _, t in rows), "a" * 3001, "ab" * 777, " \n\x85\x1c x", "日本語" * 50, "=" * 999 + "é"]:
        assert encoder.encode(text) == known.encode_ordinary(text) and encoder.decode(encoder.encode(text)).decode() == text
    assert bpe.tokenize(docs, ranks).count() == len(rows)


def test_language_model(docs, rows):
    found = language_model.scored(docs).collect()
    assert len(found) == len(rows) and all(r.score < 0 and r.n_known <= r.n_tokens for r in found)
    model = language_model.Model.guess(np.array([0.5, 0.3, 0.2]))
    symbols = np.array([0, 2, 1, 1], "<u4")
    state = model.start
    for t, s in enumerate(symbols):
        state = (state if t == 0 else state @ model.steps) * model.emission[s]
    assert model.forward(symbols, np.array([0]), np.array([4]))[0] == pytest.approx(np.log(state.sum()))


def test_quality_statistics(docs, rows):
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert found[21].base_failed and not found[21].kept and found[0].kept
    passage = rows[16][1].split()
    assert found[16].n_repeat_words == len(passage) and found[16].base_failed


def test_quality_of_small_groups(spark):
    """Few documents per source, and few of one language; the junk is made up for this test."""
    junk = " ".join(f"w{i}#$%&|<>" for i in range(120))
    texts = [(i, junk if i in (7, 63) else prose(i, 120), "en" if i < 60 else "de", f"s{i % 6}") for i in range(66)]
    found = quality.judged(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept and not base_failed").collect()} == {7, 63} and found.count() == 66


def test_every_repeated_word_has_emissions(spark, monkeypatch):
    """70,000 invented words, all seen often enough to learn from."""
    words = [f"w{i}" for i in range(70_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 50::50])) for i in range(500)], "doc_id long, text string")
    sizes, train = [], language_model.train
    monkeypatch.setattr(language_model, "train", lambda encoded, prior: sizes.append(len(prior)) or train(encoded, prior))
    found = language_model.scored(docs.unionByName(docs)).collect()
    assert sizes == [len(words) + 2] and len(found) == 1000 and all(r.score < 0 for r in found)


def test_text_full_of_secrets(spark):
    """A text with tens of thousands of strings that are made up for this test, one of them across the pieces a text is dealt with in."""
    pick = random.Random(8)
    found = [f"{pick.getrandbits(64):016x}" for _ in range(60_000)]
    text = "é" * 4_090 + " " + " ".join(found)
    docs = spark.createDataFrame([(1, text), (2, "word_" * 200_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    expected = ",".join(f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{16,}", text))
    assert rows[1].n_hex == 60_000 and rows[1].spans == expected and rows[1].base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert rows[2].spans == ""
    clean = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert clean[1] == re.sub("[0-9a-f]{16,}", "<secret>", text) and clean[2] == "word_" * 200_000


def test_known_secrets_equal_plain_patterns(spark, small_root):
    """All texts of a table, and one with made-up secrets that overlap."""
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 12, "access": 18, "hex": 16}
    made_up = "😀 token=AKIA" + "12345678" * 3 + "abcdef secret: 'short' Api_Key:" + "0a" * 9 + "\nAKIA" + "7" * 20 + "ff"
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, made_up)], "doc_id long, text string"))
    found = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    for doc_id, text in docs.collect():
        spans = [(m.start(), order, m.end(), kind) for order, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "")
                 if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert found[doc_id].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (found[doc_id].n_assign, found[doc_id].n_access, found[doc_id].n_hex) == tuple(sum(s[3] == k for s in spans) for k in patterns)


def test_near_duplicates_of_a_divided_group(spark, monkeypatch):
    """A chain of texts, each linked with its neighbours only, in blocks far smaller than the group."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[8 * i:8 * i + 100])) for i in range(30)] + [(90, "of another kind altogether, this")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: 0 for i in range(30)} | {90: 90}


def test_few_frequent_shingles_tie_no_groups(spark):
    """Twelve pairs of sets that all share one shingle stay apart; a dozen that share many are one group."""
    rows = [(i, i, i, 100, bytes([i]), [7] + [100 * (i // 2) + n for n in range(100, 110)]) for i in range(24)]
    rows += [(i, i, i, 100, bytes([i]), [7] + list(range(5000, 5010))) for i in range(24, 36)]
    sketches = spark.createDataFrame(rows, "row long, doc_id long, text_key long, n_shingles long, set binary, first array<long>")
    groups = collections.defaultdict(set)
    for r in near_duplicates.candidate_groups(sketches).collect():
        groups[r.group].add(r.row)
    assert sorted(map(sorted, groups.values())) == [[i, i + 1] for i in range(0, 24, 2)] + [list(range(24, 36))]


def test_order_of_shingles_counts_all_documents(spark):
    docs = spark.range(40_000).select(F.format_string("every word%s", F.col("id") % 2).alias("text"))
    assert sorted(near_duplicates.learn_order(docs).frequency) == sorted(int(8 * np.log2(n)) for n in (40_000, 20_000, 20_000))
