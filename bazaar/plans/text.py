"""Review text jobs: tokens, index, search, segmentation, cleaning, keywords, summaries.

Tokens everywhere are those of ``bazaar.functions.text.tokens``: after NFKC and
lower-casing, a run of Latin letters and digits, or a single CJK ideograph.
Words (for keywords and summaries) come from lexicon segmentation instead,
where runs of ideographs are cut by forward longest match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.text import WS_PATTERN, nfkc, tokens, topics
from bazaar.operators import text as TX
from bazaar.operators.relational import clean_lower, md5_bucket, scalar_row, top_k_per_group, trim_ws
from bazaar.session import cut_lineage, work_dir
from bazaar.sources.broker import distinct_events
from bazaar.sources.exchange import read_csv, write_csv
from bazaar.sources.tables import Tables


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens of every review with their positions."""
    r = Tables(spark, root).reviews
    return TX.token_rows(r, "review_id", "content").select(
        "review_id", F.col("pos").cast("int"), "token")


def review_search_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Postings (term, review, tf, positions); document lengths are written alongside."""
    post, lengths = TX.postings(Tables(spark, root).reviews, "review_id", "content")
    target = target or work_dir(spark, "review_search_index")
    post.write.mode("overwrite").parquet(f"{target}/postings")
    lengths.write.mode("overwrite").parquet(f"{target}/lengths")
    return spark.read.schema(post.schema).parquet(f"{target}/postings")


def search_queries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed search queries: NFKC, trimmed, lower-cased, non-empty."""
    ev = distinct_events(Tables(spark, root).behavior_msgs).filter(F.col("event_type") == "search")
    q = ev.select(trim_ws(F.lower(nfkc(F.col("query")))).alias("query"))
    return q.filter(F.col("query").isNotNull() & (F.col("query") != "")).distinct()


def review_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top reviews per typed query by BM25 over the review index."""
    post, lengths = TX.postings(Tables(spark, root).reviews, "review_id", "content")
    qt = TX.query_terms(search_queries(spark, root))
    return TX.best_matches(TX.bm25_weights(post, lengths, "review_id"), qt, "review_id", k)


def topic_rows(reviews: DataFrame) -> DataFrame:
    """(review_id, created_ts, topic) for each distinct topic a review mentions."""
    return reviews.select("review_id", "created_ts", F.explode(topics(F.col("content"))).alias("topic"))


def review_lexicon(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Segmentation lexicon: review topics plus category names and their '/' parts (NFKC)."""
    raw = F.regexp_extract_all(F.col("content"), F.lit(r"#(?=([^#\s　]{1,20})#)"), 1)
    tops = reviews.select(F.explode(raw).alias("w"))
    names = categories.select(F.explode(F.array_union(F.array("cat_name"),
                                                      F.split("cat_name", "/"))).alias("w"))
    lex = tops.unionByName(names).select(nfkc(F.col("w")).alias("word"))
    return lex.filter(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def review_words(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    lex = review_lexicon(t.reviews, t.categories).cache()
    words = TX.segment(t.reviews.filter(F.col("content").isNotNull()), ["review_id"],
                       F.col("content"), lex)
    return words, lex


def review_segment(spark: SparkSession, root: str) -> DataFrame:
    """Words of each review by forward longest match, flagged when in the lexicon."""
    words, lex = review_words(spark, root)
    flagged = words.join(lex.withColumn("in_lexicon", F.lit(True)), "word", "left")
    return flagged.select("review_id", F.col("pos").cast("int"), "word",
                          F.coalesce("in_lexicon", F.lit(False)).alias("in_lexicon"))


def review_clean(spark: SparkSession, root: str) -> DataFrame:
    """Review text without markup, links, emoji, control characters or extra spaces."""
    r = Tables(spark, root).reviews
    n = nfkc(F.col("content"))
    s = F.regexp_replace(n, r"<[^>]*>", "")
    s = F.regexp_replace(s, r"https?://\S*", "")
    s = F.regexp_replace(s, r"[\p{So}\p{Cs}\p{Co}\p{Cn}[\p{Cc}&&[^\s]]]", "")
    s = F.regexp_replace(s, WS_PATTERN, " ")
    s = F.regexp_replace(s, r"^ | $", "")
    out = r.select("review_id", n.alias("n"), s.alias("s"))
    clean = F.when(F.col("s") != "", F.col("s"))
    return out.select("review_id", clean.alias("clean_text"),
                      F.when(F.col("n").isNull(), F.lit(0))
                      .otherwise(F.length("n") - F.coalesce(F.length(clean), F.lit(0)))
                      .cast("int").alias("removed_chars"))


EMAIL_RE = r"(?i)[a-z0-9._%+\-]+@(?:[a-z0-9\-]+\.)+[a-z]{2,}"
PHONE_RE = r"(?<![0-9])(?:\+86 )?1[0-9]{2}[ \-]?[0-9]{4}[ \-]?[0-9]{4}(?![0-9])"


def review_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Review text with e-mail addresses and phone numbers replaced, with counts by kind."""
    r = Tables(spark, root).reviews
    c = F.col("content")
    no_email = F.regexp_replace(c, EMAIL_RE, "[EMAIL]")
    out = r.select("review_id", c.alias("c"), no_email.alias("e"))
    return out.select(
        "review_id", F.regexp_replace("e", PHONE_RE, "[PHONE]").alias("content_redacted"),
        F.coalesce(F.regexp_count("c", F.lit(EMAIL_RE)), F.lit(0)).cast("int").alias("n_email"),
        F.coalesce(F.regexp_count("e", F.lit(PHONE_RE)), F.lit(0)).cast("int").alias("n_phone"))


def review_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic survivor per normalised review text, with its copy count."""
    r = Tables(spark, root).reviews
    norm = F.regexp_replace(trim_ws(nfkc(F.col("content"))), WS_PATTERN, " ")
    g = (r.select("*", norm.alias("norm")).filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
         .groupBy("norm").agg(F.min(F.struct("created_ts", "review_id", "goods_id", "member_id")).alias("s"),
                              F.count("*").alias("copies")))
    return g.select(F.col("s.review_id").alias("review_id"), F.col("s.goods_id").alias("goods_id"),
                    F.col("s.member_id").alias("member_id"), F.col("s.created_ts").alias("created_ts"),
                    "copies")


def split_of(col: str) -> Column:
    b = md5_bucket(col, 100)
    return F.when(b < 80, "train").when(b < 90, "validation").otherwise("test")


def review_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable train/validation/test split by an md5 bucket of the review id."""
    return Tables(spark, root).reviews.select("review_id", split_of("review_id").alias("split"))


REVIEW_SPLIT_SQL = """
SELECT review_id, CASE WHEN b < 80 THEN 'train' WHEN b < 90 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT review_id, CAST(('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS b
      FROM reviews)
"""


def keyword_weights(words: DataFrame) -> DataFrame:
    """tf-idf weight of every kept word (2+ characters) of every review."""
    kept = words.filter(F.length("word") >= 2)
    tf = kept.groupBy("review_id", "word").agg(F.count("*").alias("tf"))
    n = kept.select("review_id").distinct().count()
    df = tf.groupBy("word").agg(F.count("*").alias("df"))
    return (tf.join(df, "word")
            .select("review_id", "word",
                    (F.col("tf") * F.log((F.lit(n) + 1) / (F.col("df") + 1))).alias("weight")))


def review_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top five words per review by tf * ln((N+1)/(df+1)), ties by word."""
    words, _ = review_words(spark, root)
    w = keyword_weights(words)
    top = top_k_per_group(w, ["review_id"], [F.desc("weight"), F.asc("word")], k)
    return top.select("review_id", F.col("rank").cast("int"), "word", "weight")


SENTENCE_END = r"(?<=[。！？!?.])|\r\n|\n|\r"


def review_summary(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The two best sentences of each review by mean keyword weight, in original order."""
    t = Tables(spark, root)
    words, lex = review_words(spark, root)
    weights = keyword_weights(words)
    r = t.reviews.filter(F.col("content").isNotNull())
    sents = (r.select("review_id", F.posexplode(F.split(nfkc(F.col("content")), SENTENCE_END)).alias("si", "s"))
             .select("review_id", "si", trim_ws("s").alias("s")).filter(F.col("s") != ""))
    sw = TX.segment(sents, ["review_id", "si"], F.col("s"), lex).filter(F.length("word") >= 2)
    scored = (sw.join(weights, ["review_id", "word"], "left")
              .groupBy("review_id", "si").agg(F.avg("weight").alias("score")))
    s = (sents.join(scored, ["review_id", "si"], "left")
         .withColumn("score", F.coalesce("score", F.lit(0.0))))
    w = Window.partitionBy("review_id").orderBy(F.desc("score"), F.asc("si"))
    best = s.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n)
    counts = sents.groupBy("review_id").agg(F.count("*").cast("int").alias("sentences"))
    summ = (best.groupBy("review_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("si", "s"))),
                                          lambda x: x["s"]), " ").alias("summary")))
    out = r.select("review_id").join(counts, "review_id", "left").join(summ, "review_id", "left")
    return out.select("review_id", "summary", F.coalesce("sentences", F.lit(0)).cast("int").alias("sentences"))


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a clear rating, 4-5 positive (1) and 1-2 negative (0), and their split."""
    return (reviews.filter(F.col("content").isNotNull() & F.col("rating").isin(1, 2, 4, 5))
            .select("review_id", "content", F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label"),
                    split_of("review_id").alias("split")))


def train_sentiment(train: DataFrame) -> tuple[DataFrame, list[float]]:
    """Naive Bayes over tokens: (token, l0, l1) log likelihoods, and the log priors of both classes.

    A class without training reviews has the prior minus infinity.
    """
    tr_tok = train.select("label", F.explode(tokens(F.col("content"))).alias("token"))
    prior = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = tr_tok.groupBy("token", "label").agg(F.count("*").alias("c"))
    per_term = cut_lineage(counts.groupBy("token").agg(
        F.sum(F.when(F.col("label") == 0, F.col("c")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("label") == 1, F.col("c")).otherwise(0)).alias("c1")))
    size = scalar_row(per_term.agg(F.count("*").alias("v"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("c0", "c1"))))
    terms = per_term.select("token", *(F.log((F.col(f"c{k}") + 1) / F.lit(size[f"c{k}"] + size["v"])).alias(f"l{k}") for k in (0, 1)))
    return terms, [math.log(prior[k] / sum(prior.values())) if prior.get(k) else float("-inf") for k in (0, 1)]


def sentiment_scores(reviews: DataFrame, terms: DataFrame, priors: list[float]) -> DataFrame:
    """The reviews with the log posteriors a0 and a1 (up to a shared term) and the probability of class 1."""
    sums = (TX.token_rows(reviews, "review_id", "content").join(terms, "token")
            .groupBy("review_id").agg(F.sum("l0").alias("s0"), F.sum("l1").alias("s1")))
    scored = reviews.join(sums, "review_id", "left").na.fill(0.0, ["s0", "s1"])
    scored = scored.withColumns({"a0": F.lit(priors[0]) + F.col("s0"), "a1": F.lit(priors[1]) + F.col("s1")}).drop("s0", "s1")
    return scored.withColumn("prob_positive", 1 / (1 + F.exp(F.col("a0") - F.col("a1"))))


def review_sentiment_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment of the labelled test reviews, learnt from those of the training split."""
    labelled = labelled_reviews(Tables(spark, root).reviews)
    model = train_sentiment(labelled.filter("split = 'train'"))
    scored = sentiment_scores(labelled.filter("split = 'test'"), *model)
    return scored.select("review_id", "label", F.when(F.col("a1") >= F.col("a0"), 1).otherwise(0).alias("predicted"), "prob_positive")


def review_sentiment_by_goods(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean predicted sentiment of each goods' reviews; null where none has text, or if the
    training reviews lack a class."""
    reviews = Tables(spark, root).reviews
    terms, priors = train_sentiment(labelled_reviews(reviews).filter("split = 'train'"))
    scored = sentiment_scores(reviews.select("review_id", "goods_id", "created_ts", "content"), terms, priors)
    usable = F.col("content").isNotNull() & F.lit(all(map(math.isfinite, priors)))
    week = F.to_date(F.date_trunc("week", "created_ts"))
    return scored.groupBy("goods_id", week.alias("week")).agg(
        F.count("*").alias("reviews"), F.count("content").alias("scored"),
        F.avg(F.when(usable, F.col("prob_positive"))).alias("mean_positive"))


FLASH_GOODS = (500000000, 500000004)


def search_facets(spark: SparkSession, root: str, goods_range: tuple[int, int] = FLASH_GOODS) -> DataFrame:
    """Rating, client and likes-histogram facets over reviews of chosen goods that carry a topic."""
    r = Tables(spark, root).reviews
    hits = r.filter(F.col("goods_id").between(*goods_range) & (F.size(topics(F.col("content"))) > 0))
    f = hits.select("likes", F.explode(F.array(
        F.struct(F.lit("rating").alias("facet"),
                 F.coalesce(F.col("rating").cast("string"), F.lit("null")).alias("bucket")),
        F.struct(F.lit("client").alias("facet"), F.col("client").alias("bucket")),
        F.struct(F.lit("likes").alias("facet"),
                 (F.floor(F.col("likes") / 10) * 10).cast("bigint").cast("string").alias("bucket")))).alias("f"))
    return (f.groupBy("f.facet", "f.bucket")
            .agg(F.count("*").alias("docs"), F.avg("likes").alias("avg_likes")))


def search_recommend(spark: SparkSession, root: str, k: int = 10, related: int = 5,
                     target: str | None = None) -> DataFrame:
    """Goods search: BM25 over listed titles boosted by views; related goods written per hit."""
    from bazaar.plans.recommend import goods_similarity
    t = Tables(spark, root)
    listed = t.goods.filter(clean_lower("status") == "on").select("goods_id", "title")
    post, lengths = TX.postings(listed, "goods_id", "title")
    qt = TX.query_terms(search_queries(spark, root))
    ev = distinct_events(t.behavior_msgs).filter((F.col("event_type") == "view") & F.col("goods_id").isNotNull())
    views = ev.groupBy("goods_id").agg(F.count("*").alias("views"))
    boosted = (TX.bm25_weights(post, lengths, "goods_id").join(views, "goods_id", "left")
               .select("term", "goods_id", (F.col("w") * (1 + F.log10(1 + F.coalesce("views", F.lit(0))))).alias("w")))
    out = cut_lineage(TX.best_matches(boosted, qt, "goods_id", k))
    sim = goods_similarity(t.trade_orders, t.trade_lines)
    rel = top_k_per_group(sim, ["goods_id"], [F.desc("sim"), F.asc("other_id")], related, "rel_rank")
    target = target or work_dir(spark, "search_recommend")
    (out.join(rel, "goods_id").select("query", "rank", "goods_id", "rel_rank", "other_id", "sim")
     .write.mode("overwrite").parquet(target))
    return out


def topic_untagged_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that speak of a topic without its hashtag: (topic, review_id, hits).

    Every topic of any review is searched as a phrase; the reviews tagged with it are left out.
    """
    reviews = Tables(spark, root).reviews
    tagged = cut_lineage(topic_rows(reviews).select("topic", "review_id"))
    phrases = tagged.select("topic").distinct().select("topic", tokens(F.col("topic")).alias("terms")).where(F.size("terms") > 0)
    found = TX.phrase_hits(cut_lineage(TX.postings(reviews, "review_id", "content")[0]), phrases, "review_id")
    return found.join(tagged, ["topic", "review_id"], "left_anti").select("topic", "review_id", F.col("hits").cast("int"))


def review_csv_exchange(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all reviews as CSV files for analysts, and read such files back; records that don't fit are kept aside."""
    reviews = Tables(spark, root).reviews
    target = target or work_dir(spark, "review_csv_exchange")
    write_csv(reviews, f"{target}/files")
    return read_csv(spark, f"{target}/files", reviews.schema, f"{target}/read")[0]
