"""Token counts by byte-pair merging, without producing token identifiers."""

from __future__ import annotations

import gc
import heapq
import os
import re
import string
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import map_texts

#: How sentencepiece writes a space inside its pieces.
_SPACE = "▁"


def piece_ranks(model_file: str) -> dict[str, float]:
    """Merge order of a sentencepiece BPE model's pieces: the lowest rank merges first."""
    return _ranks(sentencepiece.SentencePieceProcessor(model_file=model_file))


def _ranks(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if model.normalize(" a  ﬁ ") != f"{_SPACE * 2}a{_SPACE * 2}ﬁ{_SPACE}":
        raise ValueError("only models that keep texts as they are and put a space in front are supported")
    if any(c not in ranks for piece in ranks for c in piece):
        raise ValueError("every character of a piece must be a piece itself")
    if any(_SPACE in piece.lstrip(_SPACE) for piece in ranks):
        raise ValueError("a piece may hold spaces only at its start")
    return ranks


class MergeCounter(dict):
    """Tokens by chunk of text; a chunk is merged once and then looked up.

    At ``max_entries`` the cache becomes the older generation and a new one starts, which
    takes over what is still in use, so a worker's memory stays bounded.
    """

    def __init__(self, ranks: dict[str, float], max_entries: int = 600_000):
        self.ranks, self.max_entries, self.older = ranks, max_entries, {}

    def __missing__(self, chunk: str) -> int:
        if len(self) >= self.max_entries:
            self.older = dict(self)
            self.clear()
        count = self.older.get(chunk)
        if count is None:
            count = self.merged(chunk.replace(" ", _SPACE))
        self[chunk] = count
        return count

    def merged(self, chunk: str) -> int:
        """Initial symbols minus merges; a character outside the vocabulary counts its UTF-8 bytes."""
        rank = self.ranks.get
        symbols: list[str | None] = list(chunk)
        n = len(symbols)
        count = n if all(map(self.ranks.__contains__, chunk)) else sum(
            1 if c in self.ranks else len(c.encode()) for c in chunk)
        heap = [(r, i) for i in range(n - 1) if (r := rank(chunk[i : i + 2])) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols.append(None)
        while heap:
            r, i = heapq.heappop(heap)
            left, right = symbols[i], symbols[after[i]]
            # An entry is stale once either symbol of its pair has merged with another.
            if left is None or right is None or rank(pair := left + right) != r:
                continue
            count -= 1
            j = after[i]
            symbols[i], symbols[j] = pair, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair + symbols[k])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank(symbols[h] + pair)) is not None:
                heapq.heappush(heap, (r, h))
        return count


@lru_cache(maxsize=1)
def _counter(model: bytes) -> MergeCounter:
    """One counter a Python worker, so that later tasks find the chunks that earlier ones have merged."""
    return MergeCounter(_ranks(sentencepiece.SentencePieceProcessor(model_proto=model)))


def chunk_pattern(ranks: dict[str, float]) -> re.Pattern[str]:
    """Cut texts only where no piece of the vocabulary reaches across."""
    line = "" if any("\n" in piece for piece in ranks) else "\n"
    marks, letters = re.escape(string.punctuation), "A-Za-zÀ-ÖØ-öø-ÿ0-9"
    if any(re.search(f"[{letters}][{marks}]", piece) for piece in ranks):
        chunk = f" *[^ {line}]+| +"
    else:  # a mark after a letter begins a new chunk, so that "word", "word," and "word." share one
        chunk = f" *[^{letters} {line}]*[{letters}]+(?:[^{letters}{marks} {line}][^ {line}]*)?| *[^{letters} {line}]+| +"
    return re.compile(chunk + "|\n" * bool(line))


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of each text as the sentencepiece BPE model would encode it.

    No begin, end or other special tokens are added, and strings that look like them
    count as ordinary text.  No merge crosses a place that no piece crosses, such as a
    letter and the space after it, so texts are counted chunk by chunk and equal chunks
    are merged once.  A null or empty text has no tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    """
    ranks = piece_ranks(model_file)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary, a few MB at most
    chunks = chunk_pattern(ranks)

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        tokens = _counter(shared.value)
        texts = pc.fill_null(part.column("text"), "")
        gc.disable()  # merging makes many short lists and no cycles
        try:
            found = [sum(map(tokens.__getitem__, chunks.findall(" " + t.replace(_SPACE, " ")))) if t else 0
                     for t in texts.to_pylist()]
        finally:
            gc.enable()
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(found, pa.int64())]

    return map_texts(docs, "n_bytes long, n_tokens long", count).withColumn("over_limit", F.col("n_tokens") > limit)


def default_model(tokenizers: str | None = None) -> str:
    """The 32k-piece BPE model in ``tokenizers`` (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k-piece BPE model in ``tokenizers`` (default: TOKENIZER_DIR)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts(docs, default_model(tokenizers))
