"""Rule-based document quality: counted text statistics and an n-gram log-likelihood ratio.

A document fails the base rules when it is very short or repeats itself. Every other document is
judged by comparing multinomials over hashed word n-grams, for every length from one word to ``order`` words: one estimated
from trusted documents, one from the whole corpus. The mean log ratio per n-gram, summed over the lengths, says whether the text
is closer to the trusted writing than the corpus is on average; a fixed threshold decides. Single words tell junk from prose,
longer runs tell whether the words stand in the order of the trusted writing.

Everything runs as DataFrame expressions. The corpus counts cover every document and are
aggregated map-side into ``buckets`` rows a length; the resulting weights are one row with an array of fixed
size, which is broadcast.

Odd input: a null or blank text has no words, fails the base rules and gets ratio 0. Repeated rows
are judged one by one and count as often as they occur. With no trusted document all weights are 0,
so only the base rules decide. Columns of ``docs`` other than the id and the text pass through
untouched, unless they bear the name of an added column, which then replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.numbers import bind

SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
ORDER = 2
BUCKETS = 1 << 15
SMOOTHING = 1.0
MIN_RATIO = -0.25
TRUSTED_LIMIT = 20_000


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that occur at least twice in the text.

    Windows are compared by hash. Only texts in which a window recurs sort their windows; equal
    windows then stand side by side, and the words they cover are counted from their positions.
    """

    def covered(windows: Column) -> Column:
        def positions(by_hash: Column) -> Column:
            same = lambda i, j: F.get(by_hash, i)["h"].eqNullSafe(F.get(by_hash, j)["h"])
            hit = F.filter(by_hash, lambda w, i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(hit, lambda w: w["at"]))

        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("h"), i.alias("at"))))
        return F.aggregate(
            bind(ordered, positions),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(
                at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n")
            ),
            lambda seen: seen["n"],
        )

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
    )
    return F.when(F.size(hashes) > WINDOW, bind(windows, count)).otherwise(0)


def _longer(gram: Column, word: Column) -> Column:
    """Hash of an n-gram followed by one more word, from the hashes of both."""
    return F.xxhash64(gram, word)


def _mean_weights(hashes: Column, order: int, buckets: int) -> Column:
    """Mean weight of a text's n-grams, summed over their lengths; lengths beyond the text add 0."""
    ratio, grams = F.lit(0.0), hashes
    for k in range(order):
        size = F.size(hashes) - k
        if k:
            size = F.greatest(size, F.lit(0))
            grams = F.zip_with(F.slice(grams, 1, size), F.slice(hashes, k + 1, size), _longer)
        weight = lambda g, k=k: F.get("_weights", F.pmod(g, F.lit(buckets)).cast("int") + k * buckets)
        ratio += F.aggregate(grams, F.lit(0.0), lambda s, g: s + weight(g)) / F.greatest(size, F.lit(1))
    return ratio


def ngram_weights(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    order: int = ORDER, buckets: int = BUCKETS, trusted_limit: int = TRUSTED_LIMIT,
) -> DataFrame:
    """One row with ``_weights``: per length and bucket, log P(bucket | trusted) - log P(bucket | corpus).

    ``trusted`` lists ids of trusted documents. At most ``trusted_limit`` of them, the first in hash
    order, form the trusted sample, so that the list stays small enough to broadcast. The corpus
    counts use every document.
    """
    spark = docs.sparkSession
    sample = (
        trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted").limit(trusted_limit)
    )
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(sample), F.col("_id") == F.col("_trusted"), "left"
    )
    # Every word with the words after it, null at the end of the text.
    runs = marked.select(F.when(F.col("_trusted").isNotNull(), 1).otherwise(0).alias("t"), words_of(F.col("_text")).alias("w0"))
    runs = runs.withColumns({f"w{k}": F.slice("w0", k + 1, F.size("w0")) for k in range(1, order)})
    runs = runs.select("t", F.explode(F.arrays_zip(*[f"w{k}" for k in range(order)])).alias("run"))
    grams = [F.xxhash64("run.w0")]
    for k in range(1, order):
        grams.append(_longer(grams[-1], F.xxhash64(f"run.w{k}")))
    places = [F.when(F.col(f"run.w{k}").isNotNull(), F.pmod(g, F.lit(buckets)) + k * buckets) for k, g in enumerate(grams)]
    counts = (
        runs.select("t", F.explode(F.array(*places)).alias("bucket")).where("bucket is not null")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("t").alias("n_trusted"))
    )
    every = spark.range(order * buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").na.fill(0)
    of_length = lambda name: F.array(*[F.sum(F.when(F.floor(F.col("bucket") / buckets) == k, F.col(name)).otherwise(0)) for k in range(order)])
    table = every.agg(
        of_length("n").alias("all"), of_length("n_trusted").alias("all_trusted"),
        F.sort_array(F.collect_list(F.struct("bucket", "n", "n_trusted"))).alias("rows"),
    )
    space = SMOOTHING * buckets

    def weight(row: Column) -> Column:
        total = lambda name: F.get(name, F.floor(row["bucket"] / buckets).cast("int"))
        return F.when(total("all_trusted") == 0, 0.0).otherwise(
            F.log((row["n_trusted"] + SMOOTHING) / (total("all_trusted") + space)) - F.log((row["n"] + SMOOTHING) / (total("all") + space))
        )

    return table.select(F.transform("rows", weight).cast("array<float>").alias("_weights"))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    order: int = ORDER, buckets: int = BUCKETS, min_ratio: float = MIN_RATIO, trusted_limit: int = TRUSTED_LIMIT,
) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, base_failed, kept.

    ``ratio`` is the mean n-gram weight of the text, summed over the lengths. A document is kept when it passes the base rules
    and its ratio is at least ``min_ratio``.
    """
    weights = ngram_weights(docs, trusted, id_col, text_col, order, buckets, trusted_limit)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))

    def measure(words: Column) -> Column:
        return F.struct(
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            bind(F.transform(words, lambda w: F.xxhash64(w)), measure_hashes).alias("of_hashes"),
        )

    def measure_hashes(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            _mean_weights(hashes, order, buckets).alias("ratio"),
        )

    added = {
        "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_measured": bind(words_of(text), measure),
    }
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        docs.crossJoin(F.broadcast(weights))
        .withColumns(added)
        .withColumn("word_chars", F.col("_measured.word_chars"))
        .withColumns({c: F.col("_measured.of_hashes")[c] for c in ("n_words", "n_repeat_words", "ratio")})
        .drop("_measured", "_weights")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, trusted_ids(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
