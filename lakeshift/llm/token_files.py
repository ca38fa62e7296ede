"""Store a corpus as token ids in searchable files, and read it back.

Texts are encoded in order of ``doc_id`` and dealt to files of a few million tokens.  Each
file is a wavelet matrix with the ids and places of its texts: about 17 bits a token for a
vocabulary of up to 65,536, and any place, count or occurrence can be looked up without
unpacking the file.  Files lie in a folder that the whole cluster can reach by ``pyarrow.fs``.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshift.llm.textarrays import slices, sums
from lakeshift.llm.wavelet import WaveletMatrix
from lakeshift.session import run_dir

_BATCH_TOKENS = 1 << 20


class WordEncoder:
    """Encode texts word by word where the tokenizer never looks across white space.

    Words met before are looked up.  At ``max_words`` the cache becomes the older generation
    and a new one starts, so its memory stays bounded.  Other tokenizers encode each text as a whole.
    """

    def __init__(self, definition: str, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.max_words, self.known, self.older = max_words, {}, {}
        whole, *parts = self._encoded(["Some words,\n's 1 C#  ", "Some", "words", ",", "'s", "1", "C", "#", ""])
        self.by_word = whole == b"".join(parts)
        #: Whether a token closes a word, by its id; None if the vocabulary doesn't tell.
        self.closes = None
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self.tokenizer.get_vocab()
            self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        for i in range(0, len(texts), 10_000):
            for found in self.tokenizer.encode_batch_fast(texts[i : i + 10_000], add_special_tokens=False):
                yield array(self.code, found.ids).tobytes()

    def _new(self, words: list[str]) -> list[bytes]:
        """Ids of each word; words of letters alone share long texts, which are cut after each token that closes a word."""
        out: list[bytes | None] = [None] * len(words)
        letters = [i for i, w in enumerate(words) if w.isalpha()] if self.closes is not None else []
        for first in range(0, len(letters), 1_000):
            some = letters[first : first + 1_000]
            text = " ".join([words[i] for i in some])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) == len(some):  # otherwise a word has several parts, and each is encoded by itself
                data = ids.tobytes()
                for i, a, b in zip(some, [0, *ends], ends):
                    out[i] = data[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._encoded([words[i] for i in rest])):
            out[i] = ids
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(words[i])
        new = [i for i in missing if found[i] is None]
        for i, ids in zip(new, self._new([words[i] for i in new])):
            found[i] = ids
        if len(self.known) >= self.max_words:
            self.known, self.older = {}, self.known
        self.known.update((words[i], found[i]) for i in missing)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; null reads as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            each = list(self._encoded(texts.to_pylist()))
            return np.frombuffer(b"".join(each), self.dtype), np.array([len(e) for e in each], np.int64) // self.dtype.itemsize
        # A mark after a letter begins a token of its own, so "word", "word," and "word." share an entry.
        apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"(\pL)([.,;:!?#*$%&])", r"\1 \2")
        lists = pc.split_pattern(apart, " ")
        words = lists.flatten().dictionary_encode()
        found = self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        ids, at = np.frombuffer(b"".join(found), self.dtype), np.cumsum(size) - size
        word = words.indices.to_numpy()
        sizes = size[word]
        ends = np.cumsum(sizes)
        place = np.repeat(at[word] - ends + sizes, sizes)
        place += np.arange(len(place))
        return ids[place], sums(sizes, np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder a Python worker, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    return WordEncoder(definition)


class TokenFile:
    """One file: ``tokens`` (a wavelet matrix), and each text's ``doc_ids`` and place of its first token in ``starts``.

    ``starts`` has the number of tokens at its end.
    """

    def __init__(self, tokens: WaveletMatrix, doc_ids: pa.Array, starts: np.ndarray):
        self.tokens, self.doc_ids, self.starts = tokens, doc_ids, starts

    def save(self, path: str) -> None:
        """Write under another name first, so that a file is either whole or absent."""
        row = {"n": [self.tokens.n], "bits": [self.tokens.bits], "planes": [self.tokens.planes.tobytes()],
               "ones": [self.tokens.ones.tobytes()], "starts": [self.starts],
               "doc_ids": pa.LargeListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids)}
        types = {"planes": pa.large_binary(), "ones": pa.large_binary(), "starts": pa.large_list(pa.int64())}
        table = pa.table({k: v if isinstance(v, pa.Array) else pa.array(v, types.get(k)) for k, v in row.items()})
        store, path = _store(path)
        part = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)
        store.move(part, path)

    @classmethod
    def open(cls, path: str) -> TokenFile:
        store, path = _store(path)
        with store.open_input_file(path) as source:
            row = pa.ipc.open_file(source).get_batch(0)
        n, bits = (row.column(c)[0].as_py() for c in ("n", "bits"))
        planes, ones = (np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in (("planes", np.uint8), ("ones", np.uint32)))
        starts, ids = row.column("starts").flatten().to_numpy(), row.column("doc_ids").flatten()
        return cls(WaveletMatrix(n, planes.reshape(bits, -1), ones.reshape(bits, -1)), ids, starts)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it: ``/a``, ``file:/a`` or with a host."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, file_tokens: int = 1 << 23) -> None:
    """Encode every text with a ``tokenizers`` file, close it with ``end_id``, and write the files to a new ``folder``.

    Special tokens are not added; their strings in a text are read as the tokenizer does by
    default.  A null or empty text has only its ``end_id``.  Texts of one ``doc_id`` are kept
    apart, and those without a ``doc_id`` come first.  A text is never cut, so one of more
    than ``file_tokens`` makes a longer file.  Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    store, path = _store(folder)
    store.create_dir(f"{path}/files")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part, number = TaskContext.get().partitionId(), 0
        ids, tokens, sizes, n = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:08d}-{number:06d}.tokens"
            starts = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            TokenFile(WaveletMatrix.of(np.concatenate(tokens), bits), pa.concat_arrays(ids), starts).save(f"{folder}/files/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([int(starts[-1])]), ids[0].slice(0, 1)],
                                              ["name", "n_tokens", "doc_id"])

        for some in slices(batches, min(4 << 20, file_tokens)):
            found, size = encoder.encode(some.column("text"))
            tokens.append(np.insert(found, np.cumsum(size), end_id))
            ids.append(some.column("doc_id"))
            sizes.append(size + 1)
            n += len(tokens[-1])
            if n >= file_tokens:
                yield close()
                number += 1
                ids, tokens, sizes, n = [], [], [], 0
        if n:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, f"name string, n_tokens long, doc_id {id_type}").write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All texts of a folder: ``doc_id``, ``start`` (tokens of all texts before it) and ``tokens``.

    ``tokens`` holds unsigned 32-bit numbers, the lowest byte first.
    """
    index = spark.read.parquet(f"{folder}/index")  # a row for each file
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    id_type = index.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((r["name"], r["start"]) for b in batches for r in b.to_pylist()):
            file = TokenFile.open(f"{folder}/files/{name}")
            values = file.tokens.values()
            cuts = np.searchsorted(file.starts, np.arange(0, len(values), _BATCH_TOKENS))
            for a, b in zip(cuts, [*cuts[1:], len(file.doc_ids)]):
                if a < b:
                    some = file.starts[a : b + 1]
                    data = values[some[0] : some[-1]].astype("<u4")
                    offsets = pa.array((some - some[0]) * 4, pa.int64())
                    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, offsets.buffers()[1], pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays(
                        [file.doc_ids.slice(a, b - a), pa.array(some[:-1] + start), tokens.cast(pa.binary())], names)

    return placed.repartition(max(index.count(), 1), "name").mapInArrow(read, f"doc_id {id_type}, start long, tokens binary")


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every occurrence of a token: ``doc_id`` and ``place``, counted from the text's first token."""
    index = spark.read.parquet(f"{folder}/index")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            file = TokenFile.open(f"{folder}/files/{name}")
            places = np.array([file.tokens.find(token, i) for i in range(file.tokens.count(token))], dtype=np.int64)
            text = np.searchsorted(file.starts, places, side="right") - 1
            yield pa.RecordBatch.from_arrays([file.doc_ids.take(pa.array(text)), pa.array(places - file.starts[text])],
                                             ["doc_id", "place"])

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.select("name").repartition(max(index.count(), 1), "name").mapInArrow(find, f"doc_id {id_type}, place long")


def document_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, number and CRC-32 of every document's ids, as read back from the files.

    Encodes with the 49k-word BPE vocabulary in ``tokenizers`` (default: TOKENIZER_DIR); id 1 ends a document.
    """
    store = run_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, 1, store)
    return read_token_files(spark, store).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
