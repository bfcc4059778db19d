"""Secrets in texts: known formats by pattern, unknown ones by how random they read.

Long runs of key-like characters are compared under two first-order character Markov
models, one of random strings and one of ordinary identifiers, by their log-likelihood
ratio. Both learn from labelled samples, of every alphabet that keys are written in and of
common names, and from the corpus: values caught by the patterns are labelled random, runs
made like names ordinary. A run is judged by its parts between signs, so that a name or
path before a key does not hide it. Everything is made of Spark SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import work_dir

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
"""Kinds of known secrets, in the order in which those with one start are listed."""
LEAST_RUN = 16
RUN = f"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}"
"""What the Markov models judge."""
ORDINARY = "^(?:[_/+=-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|(?<![A-Za-z0-9])[0-9]{1,4}+))++$"
"""Runs made like names: words and short numbers, joined by signs or capitals."""
PART = "[A-Za-z0-9]+=*"
"""Parts of a run, between its signs. Padding belongs to the part before it."""
LEAST_RANDOM, SHORT_PART = 16, 3
"""Characters that random parts must span together, and up to which a part says nothing against its neighbours."""
LEAST_ASSIGNED = 12
LEAST_RATIO = math.log(1000)
"""Log-likelihood ratio from which a run counts as random: it outweighs odds of 1 to 1,000."""
CODES = 128
BACKOFF = 16
"""Observations that the overall frequency of a character counts for."""

ALPHABETS = [ascii_uppercase + ascii_lowercase + digits + signs for signs in ("", "+/", "-_")] + [
    ascii_uppercase + digits, ascii_lowercase + digits]
"""What keys are written in; each is a sample of random strings."""
SAMPLE = 20_000
"""Transitions that a sample counts for at most, so that no large one drowns the others."""
NAMES = """
access account action active address admin alert amount android annotation answer apache api app application archive
array article assets async attribute audio author available average back balance bank base batch before begin binary
blog body book boolean boot border bottom branch browser bucket buffer build button cache calendar callback camera
cancel category center change channel character chart check child class clean client close cloud code collection color
column command comment commit common company compare component compress config connection console constant contact
container content context control convert cookie copy core count country create credential cross currency current
custom customer dashboard data database date day debug default delete delivery description design destination detail
developer device dialog digest directory disable display document domain download driver duplicate duration dynamic
edit element email enable encoding end engine entry environment error event example exception execute exist export
extension external factory failure feature field file filter final find first flag folder font footer force form
format forward framework frequency from function gallery gateway general generate get github global google graph group
guide handler has hash header health height help hidden history home hook host hour html http icon identifier image
implementation import include incoming index info initial input insert install instance integer interface internal
invalid invoice item java javascript job join json kernel key label language last layout length level library license
limit line link list listener load local location lock log login long machine mail main manager map market master
match max media member memory menu message method metric migration min minute mobile mode model module monitor month
mount name native network new next node not notification null number object offset online open operation option order
organization output overview package page panel parameter parent parse part password path pattern payment permission
person phone picture pixel platform player plugin point policy popup port position post prefix preview previous price
print priority private process product profile program project property protocol provider proxy public purchase python
quality quantity query question queue quick random range rate read record redirect reference refresh region register
release remote remove render repeat replace report repository request require reset resolve resource response rest
result return review right role root route row rule sample save schedule schema scope screen script search second
section security select sender sequence series server service session set setting setup shadow share shipping short
should show sidebar sign simple site size small social sort source space special speed split sql stack standard start
state static statistics status step stop storage store stream string structure style submit subject success summary
support switch symbol sync system table target task team template temporary term test text theme thread threshold
thumbnail ticket time title token tool toolbar top total track traffic transaction transfer transform translation tree
trigger type under unique unit update upload uri url usage user util valid value variable vector verify version
vertical video view virtual visible wallet warning web website week weight widget width window with word worker
workflow wrapper write xml year zone
""".split()
"""Words that identifiers and paths are made of."""

BLOCK = 64
PIECE = 4096
"""Entries and characters that are dealt with together, so that work grows evenly with a text and its matches."""


def using(value: Column, expression: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times, computed once."""
    return F.get(F.transform(F.array(value), expression), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, those before it combined, from 0 on.

    What aggregate() accumulates is copied at every step, so it is kept short: within a
    block, and from block to block."""

    def upto(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda x, v: F.array_append(x, combine(F.element_at(x, -1), v)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return using(upto(totals, F.lit(0)), lambda starts: F.flatten(F.transform(
            blocks, lambda block, i: F.slice(upto(block, F.get(starts, i)), 1, F.size(block)))))

    return using(values, lambda v: using(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, BLOCK)), joined))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as (start, end, value), in code points."""
    between_and_hit = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(hit), F.lit(0)).alias("length"), hit.alias("hit")))

    def placed(x: Column, before: Column) -> Column:
        start = before + x["gap"]
        return F.struct(start.alias("start"), (start + x["length"]).alias("end"), x["hit"].alias("value"))

    found = using(between_and_hit, lambda all_: F.zip_with(
        all_, running(F.transform(all_, lambda x: x["gap"] + x["length"]), lambda a, b: a + b), placed))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["value"].isNotNull())).otherwise(
        F.array().cast("array<struct<start: int, end: int, value: string>>"))


def known_secrets(text: Column) -> dict[str, Column]:
    """Matches of each known format. A null text has none."""
    found = {kind: matches(text, pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda s: F.length(assigned(s["value"])) >= LEAST_ASSIGNED)
    return found


def assigned(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGNED, 2)


def scan(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The kept columns, the known secrets of each kind and, as `runs`, what key-like runs hold outside them."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*keep, body.alias("body"), *(c.alias(kind) for kind, c in known_secrets(body).items()))
    known = F.concat(*(F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for kind in PATTERNS))
    found = found.withColumn("rest", replaced(F.col("body"), known, lambda s, done: F.repeat(F.lit(" "), s["end"] - F.greatest(s["start"], done))))
    return found.withColumn("runs", matches(F.col("rest"), RUN)).drop("body", "rest")


def replaced(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """The text with fill(span, done) in place of each span, in any order; `done` is where the text before it that is dealt with ends."""
    def span(start: Column, order: int, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))

    def cut(pieces: Column) -> Column:
        borders = F.transform(pieces, lambda _, i: span((i + 1) * PIECE, 0, (i + 1) * PIECE))
        stops = F.array_sort(F.concat(borders, F.transform(spans, lambda s: span(s["start"], 1, s["end"]))))

        def part(stop: Column, done: Column) -> Column:
            before = F.substr(F.get(pieces, F.floor(done / PIECE).cast("int")), done % PIECE + 1, F.greatest(stop["start"] - done, F.lit(0)))
            return F.concat(F.coalesce(before, F.lit("")), F.when(stop["order"] == 1, fill(stop, done)).otherwise(""))

        return using(stops, lambda all_: F.array_join(F.zip_with(all_, running(F.transform(all_, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), part), ""))

    return F.when(F.size(spans) == 0, text).otherwise(
        using(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), cut))


def characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def transitions(value: Column) -> Column:
    """Codes of the neighbouring characters of an ASCII string, both in one number."""
    chars = F.transform(characters(value), lambda c: F.ascii(c))
    return F.zip_with(F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))), F.slice(chars, 2, F.size(chars)),
                      lambda a, b: a * CODES + b)


def random_samples() -> list[Counter]:
    """Transitions of evenly random strings, for each alphabet."""
    return [Counter({ord(a) * CODES + ord(b): SAMPLE / len(chars) ** 2 for a in chars for b in chars}) for chars in ALPHABETS]


def ordinary_sample() -> Counter:
    """Transitions of names in the usual spellings: joined words, capitals and numbers."""
    found = Counter()
    for i, word in enumerate(NAMES):
        other, number = NAMES[(211 * i + 97) % len(NAMES)], f"{7919 * i % 100_000:05}"
        for name in (word + other, word + other.title(), word.title() + number, word.upper(), number + other):
            found.update(ord(a) * CODES + ord(b) for a, b in zip(name, name[1:]))
    return found


def train(scanned: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every transition between ASCII characters.

    Transitions are counted over all scanned documents; at most CODES squared counts reach
    the driver.
    """
    values = F.concat(F.transform("assign", lambda s: assigned(s["value"])), F.transform("access", lambda s: s["value"]),
                      F.transform("hex", lambda s: s["value"]))
    names = F.filter(F.transform("runs", lambda s: s["value"]), lambda v: v.rlike(ORDINARY))
    labelled = (scanned.select(values.alias("values"), F.lit(True).alias("random"))
                .unionByName(scanned.select(names.alias("values"), F.lit(False).alias("random"))))
    counted = (labelled.select("random", F.explode("values").alias("value"))
               .select("random", F.explode(transitions(F.col("value"))).alias("step"))
               .where(F.col("step").between(0, CODES * CODES - 1)).groupBy("random", "step").count().collect())
    own = {label: Counter({row["step"]: row["count"] for row in counted if row["random"] == label}) for label in (True, False)}
    random = transition_logs(together([*random_samples(), own[True]]))
    ordinary = transition_logs(together([ordinary_sample(), own[False]]))
    return [a - b for a, b in zip(random, ordinary)]


def together(samples: list[Counter]) -> list[float]:
    """Counts of all samples, each scaled down to SAMPLE transitions if it has more."""
    counts = [0.0] * CODES ** 2
    for sample in samples:
        share = min(1.0, SAMPLE / max(1, sum(sample.values())))
        for step, n in sample.items():
            counts[step] += share * n
    return counts


def transition_logs(counts: list[float]) -> list[float]:
    """Log probability of each next character; rarely seen ones lean on how frequent it is overall."""
    total = sum(counts) + CODES / 2
    overall = [(sum(counts[b::CODES]) + 0.5) / total for b in range(CODES)]
    logs = []
    for a in range(0, CODES ** 2, CODES):
        seen = sum(counts[a:a + CODES])
        logs += [math.log((n + BACKOFF * p) / (seen + BACKOFF)) for n, p in zip(counts[a:a + CODES], overall)]
    return logs


def random_parts(run: Column, ratios: list[float]) -> Column:
    """Spans of a run that are likelier random strings than identifiers, by LEAST_RATIO.

    Ratios add up over neighbouring parts, from where they would fall below zero anew; a span
    ends where its sum was highest, once that has dropped by LEAST_RATIO. If no part is
    random by itself, but the run as a whole is, it is the span.
    """
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")

    def rated(part: Column) -> Column:
        ratio = F.aggregate(transitions(part["value"]), F.lit(0.0), lambda total, step: total + F.get(table, step))
        return F.struct((run["start"] + part["start"]).alias("start"), (run["start"] + part["end"]).alias("end"), ratio.alias("ratio"),
                        F.when(part["end"] - part["start"] <= SHORT_PART, F.greatest(ratio, F.lit(0.0))).otherwise(ratio).alias("weight"))

    def closed(x: Column) -> Column:
        found = (x["best"] >= LEAST_RATIO) & (x["end"] - x["start"] >= LEAST_RANDOM)
        return F.when(found, F.array_append(x["spans"], F.struct(x["start"].alias("start"), x["end"].alias("end")))).otherwise(x["spans"])

    def add(x: Column, part: Column) -> Column:
        anew = x["sum"] < F.greatest(F.lit(0.0), x["best"] - LEAST_RATIO)
        total = F.when(anew, F.lit(0.0)).otherwise(x["sum"]) + part["weight"]
        best = F.when(anew, F.lit(0.0)).otherwise(x["best"])
        return F.struct(
            F.when(anew, closed(x)).otherwise(x["spans"]).alias("spans"), F.when(anew, part["start"]).otherwise(x["start"]).alias("start"),
            F.when(total >= best, part["end"]).otherwise(F.when(anew, part["start"]).otherwise(x["end"])).alias("end"),
            total.alias("sum"), F.greatest(total, best).alias("best"), (x["whole"] + part["ratio"]).alias("whole"))

    def finish(x: Column) -> Column:
        whole = F.array(F.struct(run["start"].alias("start"), run["end"].alias("end")))
        return F.when((F.size(closed(x)) == 0) & (x["whole"] >= LEAST_RATIO), whole).otherwise(closed(x))

    nothing = F.struct(F.array().cast("array<struct<start: int, end: int>>").alias("spans"), F.lit(0).alias("start"), F.lit(0).alias("end"),
                       F.lit(-1.0).alias("sum"), F.lit(0.0).alias("best"), F.lit(0.0).alias("whole"))
    return F.aggregate(F.transform(matches(run["value"], PART), rated), nothing, add, finish)


def all_spans(ratios: list[float] | None = None) -> Column:
    """Spans of a scanned row as (start, order, end, kind), by start and kind: the known secrets and,
    given trained ratios, the parts of runs that read as random."""

    def labelled(found: Column, kind: str, order: int) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    known = [labelled(F.col(kind), kind, order) for order, kind in enumerate(PATTERNS)]
    if ratios is None:
        return F.array_sort(F.concat(*known))
    unknown = F.flatten(F.transform("runs", lambda r: random_parts(r, ratios)))
    return F.array_sort(F.concat(*known, labelled(unknown, "random", len(known))))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: the number of known secrets of each kind, a digest of their spans, and all spans."""
    spark = docs.sparkSession
    target = f"{work_dir(spark, 'secrets')}/scanned"
    scan(docs, "doc_id").write.parquet(target)
    scanned = spark.read.parquet(target)
    ratios = train(scanned)
    return scanned.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(all_spans()).cast("binary"), 256).alias("base_sha256"),
        listed(all_spans(ratios)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span, overlapping ones together, replaced by a mark."""
    return replaced(text, spans, lambda s, done: F.when(s["start"] >= done, F.lit(mark)).otherwise(""))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
