"""Mixing documents so that domains reach target shares of the tokens.

A document need not belong to one domain: a naive Bayes classifier, trained on
labelled rows, gives each document a probability per domain. Rates (how often a
document is taken) then solve a least-squares problem: the expected tokens of
each domain, summed over documents as rate x tokens x probability, should equal
the target. Projected gradient steps solve it; each is one aggregation over a
narrow table, and a document's rate follows from the few gradients so far, so no
state is kept per document. Everything is DataFrame expressions."""

from __future__ import annotations

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stored, text_or_empty

#: Labelled documents the classifier learns from, and the weights it has per
#: domain. Every word has one, which words of equal hash share.
SAMPLE = 10_000
WEIGHTS = 1 << 16
#: Words of average text that each domain is taken to have had before its own.
PRIOR_WORDS = 1_000
#: Relative distance from a target at which fitting ends, and the most steps.
TOLERANCE = 1e-3
STEPS = 60
#: The languages' shares of the mixed corpus.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def document_rates(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, version (a hash of the text),
    tokens (words), a column p_0, p_1, ... per domain in the order of ``shares``,
    rate, copies and distance.

    ``labelled`` has doc_id and domain; up to SAMPLE of its rows, chosen by a hash,
    train the classifier. ``shares`` are the domains' target shares of all tokens.
    No rate is below ``least``. The mixed corpus is as large as ``docs``, or with a
    positive ``least`` as large as needed to reach the targets without smaller
    rates. copies is the rate rounded up or down by a hash, so that it is right
    on average. distance, one value for all rows, is the largest relative distance of a
    domain's expected tokens from their target. Null and empty texts have no tokens and the domains' prior
    probabilities. Rows equal in doc_id and text get equal results."""
    domains = list(shares)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("version", F.xxhash64("text"))
    weights, prior = _classifier(texts, labelled, domains)
    p = [f"p_{k}" for k in range(len(domains))]
    found = _words(texts).join(F.broadcast(weights), "slot", "left")
    rows = F.sum((F.col("at") == 0).cast("long"))  # equal rows are grouped together
    logits = found.groupBy("doc_id", "version").agg(
        rows.alias("rows"), (F.sum((F.col("word") != "").cast("long")) / rows).cast("long").alias("tokens"),
        *[(F.coalesce(F.sum(f"w_{k}"), F.lit(0.0)) / rows + F.lit(prior[k])).alias(c) for k, c in enumerate(p)])
    top = F.greatest(*p) if len(p) > 1 else F.col(p[0])
    scaled = logits.select("doc_id", "version", "rows", "tokens", *[F.exp(F.col(c) - top).alias(c) for c in p])
    total = sum((F.col(c) for c in p[1:]), F.col(p[0]))
    members = stored(scaled.select("doc_id", "version", "rows", "tokens", *[(F.col(c) / total).alias(c) for c in p]), "membership")

    rate, distance = _fit(members, p, [shares[d] / sum(shares.values()) for d in domains], least)
    part = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "version"), F.lit(1 << 30)) / float(1 << 30)
    return (members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + part).cast("long"))
            .withColumn("distance", F.lit(distance)).withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows", "row"))


def _words(texts: DataFrame, *more: str) -> DataFrame:
    """(doc_id, version, at, word, slot): a row per word with the number of its
    weight; an empty text has one empty word, without a weight."""
    words = F.split(F.lower("text"), r"[ \t-\r]+")
    slot = F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WEIGHTS)).cast("int"))
    return texts.select("doc_id", "version", *more, F.posexplode(words).alias("at", "word")).withColumn("slot", slot)


def _classifier(texts: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Log-likelihoods w_0, w_1, ... of the words' slots by domain, and log priors."""
    chosen = (labelled.filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(SAMPLE))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")
    docs = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    seen = [F.sum((F.col("domain") == d).cast("long")) for d in domains]
    counts = stored(_words(sample, "domain").filter("slot is not null").groupBy("slot")
                    .agg(F.count("*").alias("n"), *[s.alias(f"c_{k}") for k, s in enumerate(seen)]), "word-weights")
    size, *totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", *(f"c_{k}" for k in range(len(domains))))]).first()
    average = F.col("n") / float(max(size, 1)) * PRIOR_WORDS
    weights = counts.select("slot", *[F.log((F.col(f"c_{k}") + average) / float(t + PRIOR_WORDS)).alias(f"w_{k}") for k, t in enumerate(totals)])
    n = sum(docs.values()) + len(domains)
    return weights, [log((docs.get(d, 0) + 1) / n) for d in domains]


def _fit(members: DataFrame, p: list[str], shares: list[float], least: float) -> tuple[Column, float]:
    """The rate of a document, as an expression over its probabilities, and the
    relative distance from the targets that is left.

    Minimises the squared distances from the targets, each divided by the
    domain's tokens. Measured by tokens, its gradient has a Lipschitz constant
    of at most 1, so steps of length 1 always descend."""
    mass = F.col("rows") * F.col("tokens")
    whole = members.agg(*[F.coalesce(F.sum(mass * F.col(c)), F.lit(0.0)) for c in p]).first()
    size = sum(whole)
    if least > 0:
        size = least * max((m / s for m, s in zip(whole, shares) if s > 0), default=0.0)
    targets = [size * s for s in shares]
    steps: list[list[float]] = []

    def rate() -> Column:
        start = F.lit(max(1.0, least))
        if not steps:
            return start
        past = F.array(*[F.array(*map(F.lit, g)) for g in steps])
        return F.aggregate(past, start, lambda r, g: F.greatest(F.lit(float(least)), r - sum((g[k] * F.col(c) for k, c in enumerate(p[1:], 1)), g[0] * F.col(p[0]))))

    error = float("inf")
    while True:
        now = members.agg(*[F.coalesce(F.sum(mass * F.col(c) * rate()), F.lit(0.0)) for c in p]).first()
        before, error = error, max((abs(x - t) / max(t, 1.0) for x, t in zip(now, targets)), default=0.0)
        if error <= TOLERANCE or abs(before - error) <= 1e-6 * error or len(steps) == STEPS:
            break
        steps.append([(x - t) / m if m > 0 else 0.0 for x, t, m in zip(now, targets, whole)])
    return rate(), error


def mixed(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """``docs`` with every row repeated as often as its rate says."""
    version, copies, copy = (free_name(docs, c) for c in ("text_version", "copies", "copy"))
    rates = (document_rates(docs, labelled, shares, least).filter("copies > 0")
             .select(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"), F.col("copies").alias(copies)).distinct())
    keyed = docs.withColumn(version, F.xxhash64(text_or_empty()))
    return (keyed.join(rates, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col(version) == F.col("of_version")))
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(*docs.columns))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document for fixed shares of four languages.

    The labelled documents' languages train the classifier; what a document's own
    row says about its language is not used for its rate."""
    docs = read(spark, folder, "documents")
    return document_rates(docs, language_labels(docs, read(spark, folder, "labels")), LANGUAGE_SHARES)


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of the documents that have labels."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
