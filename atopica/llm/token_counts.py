"""Token counts of a corpus for every context limit at once, from an exact length histogram.

Documents are encoded once and reduced to (length, number of documents). Suffix sums over the lengths
then give, for each length taken as a limit, how many documents are at least that long and how many
tokens remain when longer documents are truncated to it. The histogram has at most as many rows as the
longest document has tokens, however many documents there are.

Odd input: null and empty texts have length 0 and are counted; repeated rows count as often as they occur;
an empty table gives an empty histogram. Columns other than the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.llm.tokens import count_tokens, read_ranks

# Lengths per block of the suffix sums: sums run within blocks, then over the few block totals.
BLOCK = 1024


def length_histogram(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """(n_tokens, documents): how many documents have each encoded length."""
    return docs.select(count_tokens(ranks)(F.col(text_col)).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def limits(histogram: DataFrame) -> DataFrame:
    """Per length: documents_from and tokens_from (documents at least that long), truncated_tokens
    (corpus size if texts are cut at that length) and share_within (share of documents no longer).

    Lengths are gathered into blocks, so that only block totals pass through one task.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = histogram.groupBy(F.floor(F.col("n_tokens") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("n_tokens", "documents")).alias("rows"),
        F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens"),
    )
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = ("documents", "tokens")
    blocks = blocks.withColumns(
        {f"{n}_after": F.coalesce(F.sum(f"block_{n}").over(after), F.lit(0)) for n in names}
        | {f"{n}_all": F.sum(f"block_{n}").over(every) for n in names}
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        blocks.select("block", *[f"{n}_{k}" for n in names for k in ("after", "all")], F.inline("rows"))
        .withColumns({
            "documents_from": F.sum("documents").over(within) + F.col("documents_after"),
            "tokens_from": F.sum(tokens).over(within) + F.col("tokens_after"),
        })
        .select(
            "n_tokens", "documents", "documents_from", "tokens_from",
            (F.col("tokens_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
            (1 - (F.col("documents_from") - F.col("documents")) / F.col("documents_all")).alias("share_within"),
        )
    )


def document_token_counts(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The length histogram of all documents with its sums for every limit."""
    return limits(length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(ranks_path)))
