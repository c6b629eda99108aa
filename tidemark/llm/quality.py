"""Quality rules: text statistics, hard limits and a log-likelihood ratio test.

Everything is a DataFrame expression. Word unigrams and bigrams are hashed into
a fixed number of buckets; two multinomials over those buckets, one from a
trusted target and one from the whole raw corpus, give each bucket a log ratio.
A document's score is the mean ratio over its n-grams, and every document is
compared with one threshold, so the same input always gives the same verdict.

Null and empty texts have no words: all counts are 0 and the hard limits reject
them. Repeated rows are judged alike and all returned. An empty table gives an
empty result. Other columns pass through, except those named like an output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL = r"[#*$%&|<>]"
NOT_WHITE = r"[^\x20\x09-\x0D]"


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spaced(text: Column) -> Column:
    """``text`` with each ASCII white-space character as a space; null as empty."""
    text = F.coalesce(text, F.lit(""))
    for white in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The runs of characters other than the six ASCII white-space characters."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_hashes(words: Column) -> Column:
    """One 64-bit hash a word; n-grams are hashed from these, not from the text again."""
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_window_words(hashes: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0))),
                          lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))

    def repeated(ordered: Column) -> Column:
        found = F.transform(ordered, lambda w, k: F.when(
            (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]), w["i"]))
        return F.sort_array(F.array_compact(found))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Windows overlap: each start adds only the words that the one before left out.
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(bound(placed, repeated), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")), lambda a: a["n"])

    # Most texts repeat no window, and sorting with places is only needed for those that do.
    return bound(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)))


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike(NOT_WHITE))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Bucket numbers of all word unigrams and bigrams, given the words' hashes; the start counts as a word before."""
    def bucket(h: Column) -> Column:
        return F.pmod(h, F.lit(buckets)).cast("int")
    return F.concat(F.transform(hashes, bucket), F.transform(
        hashes, lambda h, i: bucket(F.xxhash64(F.get(hashes, i - 1), h))))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_id of each document that every one of its labels calls good."""
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("q"))
            .where("q = 1").select("doc_id"))


def half_of(text: Column) -> Column:
    """0 or 1; copies of a text share a half, so that no text is judged by what was learned from itself."""
    return F.pmod(F.xxhash64(text), F.lit(2))


def bucket_counts(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """n-grams per bucket: ``r`` in all texts, ``t0`` and ``t1`` in the two halves of the trusted ones."""
    # Labels grow with the corpus, so both sides are dealt out by id; hashing the ids spares sorting the texts.
    marked = docs.select("doc_id", "text").join(
        trusted.withColumn("good", F.lit(True)).hint("shuffle_hash"), "doc_id", "left")
    # The half is found before the texts are taken apart, once for each text and not for each n-gram.
    halved = marked.select("text", F.when(F.col("good"), half_of(F.col("text"))).alias("half"))
    grams = halved.select("half", F.explode(bound(
        word_hashes(words_of(F.col("text"))), lambda h: ngram_buckets(h, buckets))).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count("*").alias("r"), *(
        F.count_if(F.col("half") == k).alias(f"t{k}") for k in (0, 1)))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, smoothing: float = 1.0) -> DataFrame:
    """(half, weights): log(p_target / p_raw) of every bucket, as one array of ``buckets`` numbers.

    The weights for half 0 are learned from half 1 of the trusted texts and the
    other way round, those for half -1 from all of them. Where there is no text
    to learn from, all ratios are null.
    """
    spark = docs.sparkSession
    counts = (spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
              .join(bucket_counts(docs, trusted, buckets), "bucket", "left").na.fill(0, ["r", "t0", "t1"])
              .withColumn("t", F.col("t0") + F.col("t1")))
    totals = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "r", "t", "t0", "t1"))).alias("c"),
                        *(F.sum(k).alias(k) for k in ("r", "t", "t0", "t1")))

    # The target's counts are smoothed towards the raw shares, so what only the raw texts hold always counts against.
    spread = F.lit(smoothing * buckets)

    def ratios(k: str) -> Column:
        return F.transform("c", lambda x: F.when(F.col(k) > 0, F.log(
            (x[k] * (F.col("r") + spread) / (x["r"] + smoothing) + spread) / (F.col(k) + spread)))).alias(k)
    # A small table rather than constants: those would be repeated in the text of every plan that Spark keeps.
    learned = totals.select(*map(ratios, ("t", "t1", "t0"))).first()
    return spark.createDataFrame(list(zip((-1, 0, 1), learned, strict=True)), "half long, weights array<double>")


def mean_ratio(hashes: Column, weights: Column, buckets: int) -> Column:
    """The mean log ratio over a text's n-grams; 0 where it has none."""
    return bound(ngram_buckets(hashes, buckets), lambda grams: F.when(F.size(grams) == 0, 0.0).otherwise(
        F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(weights, g)) / F.size(grams)))


def held_out_scores(docs: DataFrame, trusted: DataFrame, learned: DataFrame,
                    buckets: int, min_words: int) -> DataFrame:
    """``score`` of each trusted text of ``min_words`` or more, by what the other half teaches."""
    texts = docs.select("doc_id", "text", half_of(F.col("text")).alias("half")).join(F.broadcast(learned), "half")
    scores = texts.select("doc_id", bound(word_hashes(words_of(F.col("text"))), lambda h: F.when(
        F.size(h) >= min_words, mean_ratio(h, F.col("weights"), buckets))).alias("score"))
    # Scoring comes first, so that the join moves a number for each document and not its text.
    return scores.join(trusted, "doc_id").select("score")


def judge_quality(docs: DataFrame, labels: DataFrame, *, buckets: int = 16384,
                  target_share_lost: float = 0.002, margin: float = 0.02,
                  min_words: int = 50, max_repeat_share: float = 0.5) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``score``, ``threshold`` and ``kept``.

    ``labels`` (doc_id, quality) names the trusted documents; all of them train
    the target multinomial, while the raw one counts every document. For the
    threshold, each half of the trusted texts is scored by what the other half
    teaches: ``target_share_lost`` of these scores lie below it by more than
    ``margin``. With too few trusted documents for two halves there is no
    threshold, and only the hard limits decide.
    """
    trusted = trusted_ids(labels)
    learned = log_ratios(docs, trusted, buckets)
    lowest = held_out_scores(docs, trusted, learned, buckets, min_words).agg(
        F.percentile_approx("score", F.lit(target_share_lost), F.lit(10_000))).first()[0]
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.length(F.replace(spaced(text), F.lit(" "), F.lit("")))
    found = max(docs.columns, key=len) + "_"  # a name that no column has
    weights = learned.where("half = -1").select(F.col("weights").alias(f"{found}_"))
    judged = docs.crossJoin(F.broadcast(weights))
    judged = judged.withColumn(found, bound(word_hashes(words_of(text)), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        repeated_window_words(h).alias("n_repeat_words"),
        F.coalesce(mean_ratio(h, F.col(f"{found}_"), buckets), F.lit(0.0)).alias("score"))))
    judged = judged.withColumns({
        "n_words": F.col(found)["n_words"],
        "word_chars": length.cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": duplicate_lines(text).cast("long"),
        "n_repeat_words": F.col(found)["n_repeat_words"],
        "score": F.col(found)["score"],
        "threshold": F.lit(None if lowest is None else lowest - margin).cast("double"),
    }).drop(found, f"{found}_")
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= F.col("threshold"), F.lit(True)))
