"""Pack training sequences into batches of similar length, so that little is padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.token_counts import default_model, token_counts
from lakeshift.session import shared_dir

#: Batches that one shard of a bucket fills; only its last one can be short.
_SHARD_BATCHES = 64


def words_and_marks(text: str = "text") -> Column:
    """Length of a text in words and punctuation marks, a stand-in for a tokenizer's count."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"))


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The bucket lengths that give the least padding, by dynamic programming.

    ``histogram`` has the number of sequences of each length; a sequence is padded to
    the shortest bucket that holds it.  Takes buckets × lengths² steps.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    count = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()]))).astype(float)
    # Sequences i..j-1 in one bucket take lengths[j-1] places each; their own tokens are a constant.
    places = np.full(len(lengths) + 1, np.inf)
    places[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        best, cut = places.copy(), np.full(len(lengths) + 1, -1)
        for j in range(1, len(lengths) + 1):
            total = places[:j] + lengths[j - 1] * (count[j] - count[:j])
            i = int(total.argmin())
            if total[i] < best[j]:
                best[j], cut[j] = total[i], i
        places = best
        cuts.append(cut)
    chosen, j = [], len(lengths)
    for cut in reversed(cuts):
        if cut[j] >= 0:
            chosen.append(int(lengths[j - 1]))
            j = cut[j]
    return chosen[::-1]


def pack(docs: DataFrame, length: Column | None = None, max_length: int = 4096, buckets: int = 16,
         batch_tokens: int = 65_536) -> DataFrame:
    """Deal every text to a batch of its length bucket; a batch holds ``batch_tokens`` with padding.

    ``length`` counts a text's tokens (default: words and punctuation marks).  A longer
    text than ``max_length`` becomes several sequences, so no token is lost.  A text
    without tokens, or null, makes no sequence.  Repeated rows are packed as often as
    they come.  Each bucket is split by a hash into shards of 64 batches, so no task
    sorts a whole bucket and at most one batch in 64 is short.

    Returns a row a sequence: ``doc_id``, ``piece``, ``start_token``, ``n_tokens``,
    ``bucket_tokens`` (length with padding), ``shard``, ``batch`` and ``slot``.  A batch is
    identified by ``bucket_tokens``, ``shard`` and ``batch``.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", (words_and_marks() if length is None else length).cast("long").alias("size")).where(
        "size > 0").checkpoint()  # a few bytes a text, read twice below
    pieces = F.sequence(F.lit(0), F.ceil(F.col("size") / max_length).cast("int") - 1)
    sequences = sizes.select("doc_id", "size", F.explode(pieces).alias("piece")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * max_length).alias("start_token"),
        F.least(F.lit(max_length), F.col("size") - F.col("piece").cast("long") * max_length).alias("n_tokens"))

    histogram = {r.n_tokens: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}  # max_length rows at most
    bounds = bucket_lengths(histogram, buckets) or [max_length]
    held = [sum(n for size, n in histogram.items() if low < size <= high) for low, high in zip([0, *bounds], bounds)]
    per_batch = [max(1, batch_tokens // high) for high in bounds]
    shards = [-(-n // (size * _SHARD_BATCHES)) or 1 for n, size in zip(held, per_batch)]

    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda high: high < F.col("n_tokens")))
    place = F.xxhash64("doc_id", "piece")

    def of_bucket(values: list[int]) -> Column:
        return F.get(F.array(*(F.lit(v).cast("long") for v in values)), "bucket")

    dealt = sequences.withColumn("bucket", bucket).withColumn("place", place).select(
        "*", of_bucket(bounds).alias("bucket_tokens"), F.pmod("place", of_bucket(shards)).alias("shard"))
    row = F.row_number().over(Window.partitionBy("bucket_tokens", "shard").orderBy("place", "doc_id", "piece")) - 1
    return dealt.withColumn("row", row).select(
        "doc_id", "piece", "start_token", "n_tokens", "bucket_tokens", "shard",
        F.floor(F.col("row") / of_bucket(per_batch)).alias("batch"), (F.col("row") % of_bucket(per_batch)).alias("slot"))


def pack_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``pack`` by the tokens of a sentencepiece BPE model (default: the 32k-piece one in TOKENIZER_DIR)."""
    return pack(token_counts(docs, model_file or default_model()), F.col("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document dealt to a training batch."""
    return pack_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
