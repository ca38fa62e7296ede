"""Find and remove benchmark passages with a suffix automaton of the benchmark's items."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import map_texts, slices

#: Bytes of words: digits, letters (A-Z in lower case) and everything beyond ASCII; others separate.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))
_WORD = re.compile(rb"[^ ]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items.

    A state stands for the word sequences that end at the same places of the items;
    following a text word by word keeps the longest match that ends at each word.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, normalised(text).split()) for name, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by state, kept where a state holds a whole window.
        self.items: dict[int, set[str]] = {}
        #: Items shorter than a window, by the state of their whole text.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in texts:
            state = 0
            for word in words:
                state = above = self.next[state][word]
                while self.length[above] >= window and name not in self.items.setdefault(above, set()):
                    self.items[above].add(name)
                    above = self.link[above]
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))
        #: Least match length at which a state has something to report.
        self.report = [1 << 60] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = [n for n, _ in self.short.get(s, ())] + [window] * (self.length[s] >= window)
            self.report[s] = min([self.report[self.link[s]], *own])

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state for the match ending in ``p`` plus ``word``, split off a longer one if need be."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of words inside item windows, and the items those windows come from."""
        following, link, length, report = self.next, self.link, self.length, self.report
        root, state, size = following[0].get, 0, 0
        ends = []
        for i, word in enumerate(words):
            if state:
                to = following[state].get(word)
                while to is None and state:
                    state = link[state]
                    size = length[state]
                    to = following[state].get(word)
            else:
                to = root(word)
            if to is None:
                size = 0
                continue
            state = to
            size += 1
            if size >= report[state]:
                ends.append((i + 1, state, size))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for end, state, size in ends:
            longest = 0
            while state > 0:
                if self.length[self.link[state]] < self.window <= size and self.length[state] >= self.window:
                    longest = self.window
                    found |= self.items[state]
                for n, name in self.short.get(state, ()):
                    if n <= size:
                        longest = max(longest, n)
                        found.add(name)
                state = self.link[state]
            start = end - longest
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans, found


def normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(_WORD_BYTES)


@lru_cache(maxsize=1)
def _automaton(part: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton(part.value, window)


def _item_parts(items: DataFrame, max_words: int) -> list[Broadcast]:
    """The items in parts of about ``max_words`` words, so that an automaton fits in a worker's memory."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    n = words // max_words + 1
    context = items.sparkSession.sparkContext
    parts = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n))
    return [context.broadcast([(r.item_id or "", r.text) for r in part.collect()]) for part in parts]


def _hits(texts: list[list[bytes]], parts: list[Broadcast], window: int) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans and items found in each text; all texts meet one part before the next is built."""
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    found: list[set[str]] = [set() for _ in texts]
    for part in parts:
        automaton = _automaton(part, window)
        for i, words in enumerate(texts):
            more, names = automaton.matches(words)
            spans[i] += more
            found[i] |= names
    return [(_merged(s), names) for s, names in zip(spans, found)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, part_words: int = 200_000) -> DataFrame:
    """Words of each text that lie in a run of ``window`` words which a benchmark item also has.

    Words are compared in lower case and without punctuation.  An item of fewer words
    than ``window`` counts as one run; an item or text without words matches nothing,
    and so does null.  ``items`` has ``item_id`` and ``text``; repeated items count once.
    Benchmarks beyond ``part_words`` words are matched part by part, each batch of texts
    against one part after the other.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (ids, as sorted text).
    """
    parts = _item_parts(items, part_words)

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [normalised(text).split() for text in batch.column("text").to_pylist()]
        hits = _hits(texts, parts, window)
        n_words = [len(words) for words in texts]
        n_hit = [sum(b - a for a, b in spans) for spans, _ in hits]
        names = [sorted(found) for _, found in hits]
        return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string()))]

    return map_texts(docs, "n_words long, n_hit long, items array<string>", scan)


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                              part_words: int = 200_000) -> DataFrame:
    """Cut benchmark passages out of the texts and drop texts that mostly consist of them.

    A text whose matched words exceed ``max_coverage`` of all its words is dropped; from
    others each matched span goes, with the punctuation inside it.  Texts without a match
    and null texts stay as they are.  Keeps the columns of ``docs``.
    """
    parts = _item_parts(items, part_words)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, keep = batch.column("text").to_pylist(), []
            words = [normalised(text).split() for text in texts]
            for i, (spans, _) in enumerate(_hits(words, parts, window)):
                text = texts[i]
                keep.append(sum(b - a for a, b in spans) <= max_coverage * len(words[i]))
                if spans and keep[-1]:
                    at = [m.span() for m in _WORD.finditer(normalised(text))]
                    raw, rest, done = text.encode(), [], 0
                    for a, b in spans:
                        rest.append(raw[done : at[a][0]])
                        done = at[b - 1][1]
                    texts[i] = b"".join([*rest, raw[done:]]).decode()
            k = batch.schema.get_field_index("text")
            yield batch.set_column(k, "text", pa.array(texts, batch.schema.field(k).type)).filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
