import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F
from bazaar.plans import text
from bazaar.sources.tables import read_table
from tests.oracle import assert_same


def _py_tokens(s):
    s = unicodedata.normalize("NFKC", s).lower()
    out, run = [], ""
    for ch in s:
        latin = ("LATIN" in unicodedata.name(ch, "")) or ch.isdigit() and unicodedata.category(ch) == "Nd"
        han = "CJK UNIFIED" in unicodedata.name(ch, "")
        if latin:
            run += ch
            continue
        if run:
            out.append(run)
            run = ""
        if han:
            out.append(ch)
    if run:
        out.append(run)
    return out


def test_tokens_match_python(spark, root):
    rows = read_table(spark, root, "reviews").select("review_id", "content").collect()
    want = {(r["review_id"], i, t) for r in rows if r["content"] for i, t in enumerate(_py_tokens(r["content"]))}
    got = {(r["review_id"], r["pos"], r["token"]) for r in text.review_tokens(spark, root).collect()}
    assert got == want


def test_bm25_matches_python(spark, root):
    rows = read_table(spark, root, "reviews").select("review_id", "content").collect()
    docs = {r["review_id"]: _py_tokens(r["content"]) for r in rows if r["content"]}
    docs = {k: v for k, v in docs.items() if v}
    import math
    n = len(docs)
    avg = sum(len(v) for v in docs.values()) / n
    df = Counter(t for v in docs.values() for t in set(v))
    got = text.review_search(spark, root).collect()
    assert got
    for r in got[:50]:
        q = set(_py_tokens(r["query"]))
        d = docs[r["review_id"]]
        tf = Counter(d)
        s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * 2.2 /
                (tf[t] + 1.2 * (0.25 + 0.75 * len(d) / avg)) for t in q if t in tf)
        assert abs(s - r["score"]) < 1e-9 * max(1, s)


def test_redaction_idempotent(spark, root):
    df = text.review_redaction(spark, root)
    again = df.select(F.regexp_count("content_redacted", F.lit(text.EMAIL_RE)).alias("e"),
                      F.regexp_count("content_redacted", F.lit(text.PHONE_RE)).alias("p"))
    assert again.filter("e > 0 or p > 0").count() == 0
    assert df.agg(F.sum("n_email")).first()[0] > 0


def test_redaction_hand_case(spark):
    # made-up contact details for the test
    r = spark.createDataFrame([("mail A.b@x-y.com or +86 100 1234 5678, 10012345678 and 1001234567890",)], "c string")
    out = r.select(F.regexp_replace(F.regexp_replace("c", text.EMAIL_RE, "[EMAIL]"), text.PHONE_RE, "[PHONE]")).first()[0]
    assert out == "mail [EMAIL] or [PHONE], [PHONE] and 1001234567890"


def test_split_matches_sql(spark, root):
    assert_same(text.review_split(spark, root), root, text.REVIEW_SPLIT_SQL)
