"""Language identification that allows for texts in several languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import Texts, map_texts, slices

UNKNOWN = "und"
_BITS = 16
_SEGMENT = 64
#: Share of trigrams that any text may have from outside the known languages.
_STRANGE = 0.1
#: Least mean gain of a trigram over an even draw, in nats.  With a model of four western
#: languages, letters at random lie near -1.5, and Finnish, Polish and Hungarian near -0.8.
_LEAST_GAIN = -1.1
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint32)
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def _trigrams(texts: Texts) -> np.ndarray:
    """Slot of the three bytes that begin at each byte, letters A-Z in lower case."""
    b = np.concatenate((_LOWER[texts.bytes], np.full(2, 10, np.uint32)))
    mixed = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(32 - _BITS)).astype(np.int32)


def has_letter(column: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], dtype=bool)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each trigram slot in each language."""

    languages: list[str]
    log_probability: np.ndarray

    def mixtures(self, column: pa.Array, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in each text, and whether the text has a letter.

        A text is a row of segments of 64 bytes, each in one language.  Expectation
        maximisation estimates the shares.  Languages join the set, the likeliest first,
        while they raise the likelihood by more than half the logarithm of the number of
        segments each.
        """
        texts, k = Texts(column), len(self.languages)
        lettered = has_letter(column)
        n = -(-np.diff(texts.bounds) // _SEGMENT)
        first = np.concatenate(([0], np.cumsum(n)[:-1]))
        text = np.repeat(np.arange(len(texts)), n)
        starts = texts.bounds[text] + _SEGMENT * (np.arange(len(text)) - first[text])
        slots = _trigrams(texts)
        scores = np.stack([np.add.reduceat(table[slots], starts) for table in self.log_probability], axis=1).astype(np.float64)
        top = scores.max(axis=1)
        scores = np.maximum(scores, top[:, None] - 600)  # within reach of a 64-bit exponential
        likelihood = np.exp(scores - top[:, None])

        def estimate(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shares = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(rounds):
                parts = likelihood * shares[text] + 1e-300
                shares = np.add.reduceat(parts / parts.sum(axis=1, keepdims=True), first) / n[:, None]
                shares = np.where(allowed, shares, 0)
            fit = np.log((likelihood * shares[text]).sum(axis=1) + 1e-300) + top
            return shares, np.add.reduceat(fit, first)

        totals = np.add.reduceat(scores, first)
        single = np.arange(k) == totals.argmax(axis=1)[:, None]
        best, value = single.astype(float), totals.max(axis=1)
        if k > 1:
            shares, _ = estimate(np.ones((len(texts), k), dtype=bool))
            place = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
            growing = np.ones(len(texts), dtype=bool)
            for size in range(2, k + 1):
                shares, fit = estimate(place < size)
                fit -= 0.5 * (size - 1) * np.log(n + 1)
                growing &= fit > value
                if not growing.any():
                    break
                best[growing], value[growing] = shares[growing], fit[growing]
        return best, lettered

    def explains(self, column: pa.Array, shares: np.ndarray) -> np.ndarray:
        """Whether the mixture of each text explains its words better than it would letters at random.

        Only trigrams of three letters count, so numbers, marks and keys beside a sentence
        don't speak against it; a text without any has nothing against it.  Nor do letters of
        a script that no known language uses; a language without labels in a known script
        stays for the trigrams that it shares with others.
        """
        texts = Texts(column)
        letter = _LETTER[np.concatenate((texts.bytes, np.zeros(2, np.uint8)))]
        at = np.flatnonzero(letter[:-2] & letter[1:-1] & letter[2:])
        slots, text = _trigrams(texts)[at], np.searchsorted(texts.bounds, at, side="right") - 1
        likelihood = np.zeros(len(at), np.float32)
        for table, share in zip(self.log_probability, shares.T.astype(np.float32)):
            likelihood += np.exp(table)[slots] * share[text]
        seen = np.any([table > table.min() for table in self.log_probability], axis=0)[slots]
        gain = np.log((1 - _STRANGE) * likelihood * (1 << _BITS) * seen + _STRANGE)
        foreign = np.concatenate((texts.bytes, np.zeros(2, np.uint8))) >= 0x80
        gain[foreign[at] & foreign[at + 1] & foreign[at + 2] & ~seen] = 0
        return np.bincount(text, gain - _LEAST_GAIN, len(texts)) >= 0


def learn_languages(docs: DataFrame, languages: str = "lang", sample: int = 1000, smoothing: float = 0.5) -> LanguageModel:
    """Count byte trigrams over about ``sample`` labelled texts of each language.

    The texts are picked by a hash of their id, evenly over the table, and all of a language
    that has fewer; rows without a text or language are left out.  Only the number of texts
    and the trigram counts of each language reach the driver: 65,536 a language.
    """
    labelled = docs.select("doc_id", "text", F.col(languages).alias("language")).where(
        "text is not null and language is not null")
    found = labelled.groupBy("language").count().collect()
    rates = [F.lit(v) for r in found for v in (r["language"], 1_000_000 * sample // r["count"] + 1)]
    rate = F.create_map(*rates)[F.col("language")] if rates else F.lit(0)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            names = np.array(batch.column("language").to_pylist(), dtype=object)
            slots, language = _trigrams(texts), np.repeat(names, np.diff(texts.bounds))
            for name in sorted(set(names)):
                seen = np.bincount(slots[language == name], minlength=1 << _BITS)
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(seen[at], pa.int64())],
                    ["language", "slot", "n"])

    counts = (chosen.select("text", "language").mapInArrow(count, "language string, slot int, n long")
              .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts.language.unique())
    table = np.full((len(names), 1 << _BITS), smoothing)
    table[np.searchsorted(names, counts.language), counts.slot] += counts.n
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each text, its share of the text, and all languages found in it.

    A text that is null or has no letter is ``und`` with share 0, and so is every text
    if the model knows no language.  Returns ``doc_id``, ``language``, ``share`` (0 to 1)
    and ``languages`` (by share, largest first).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB a language

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        if not known.languages:
            return [pa.array([UNKNOWN] * part.num_rows), pa.array([0.0] * part.num_rows),
                    pa.array([[]] * part.num_rows, pa.list_(pa.string()))]
        shares, lettered = known.mixtures(part.column("text"))
        order = np.argsort(-shares, axis=1, kind="stable")
        names = [known.languages[i] if ok else UNKNOWN for i, ok in zip(order[:, 0], lettered)]
        several = [[known.languages[i] for i in row if s[i] > 0] if ok else []
                   for row, s, ok in zip(order, shares, lettered)]
        return [pa.array(names), pa.array(np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                pa.array(several, pa.list_(pa.string()))]

    return map_texts(docs, "language string, share double, languages array<string>", predict)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the texts in which no language can be found; keeps the columns of ``docs``.

    These are texts without a letter, and texts whose words look to every mixture of the
    known languages like letters at random.  A model that knows no language can't judge
    words, so then every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.column("text")
            if shared.value.languages:
                shares, found = shared.value.mixtures(column)
                found &= shared.value.explains(column, shares)
            else:
                found = has_letter(column)
            yield part.filter(pa.array(found))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Rows kept from learning: a quarter of the ids, by their CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("share").alias("score"), "languages")
