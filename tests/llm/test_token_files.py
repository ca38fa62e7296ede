import os
import zlib
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeshift.llm.token_files import TokenFile, WordEncoder, document_token_ids, find_token, read_token_files, write_token_files
from lakeshift.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize(("n", "bits"), [(0, 3), (1, 1), (511, 5), (512, 5), (513, 5), (5000, 17)])
def test_wavelet_matrix(n, bits):
    values = np.random.default_rng(n).integers(0, min(1 << bits, 32), n).astype(np.uint32) << (bits - min(bits, 5))
    matrix = WaveletMatrix.of(values, bits)
    assert matrix.values().tolist() == values.tolist()
    assert [matrix[i] for i in range(0, n, 7)] == values[::7].tolist()
    for token in {*values.tolist(), 0, 1 << bits}:
        places = np.flatnonzero(values == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, n // 3, n // 2) == ((places >= n // 3) & (places < n // 2)).sum()
        assert [matrix.find(token, i) for i in range(len(places) + 1)] == [*places.tolist(), -1]
    with pytest.raises(IndexError):
        matrix[n]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


#: Made-up texts with what could change at a cut between words: marks, contractions, white space of all kinds,
#: combining letters and special strings.
ODD = ["don't 'S stop,-- now...'ll", "a b c\x85d\x1ce\r\n\tf", "ΟΔΟΣ ΣΑΣ Straße ﬁ", "é ́x ;;",
       "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", " lead  and trail  ", "12 345,6"]


def test_files_hold_what_the_library_encodes(spark, docs, by_id, tokenizer_file, workdir):
    odd = spark.createDataFrame([(i, t, "xx", "clash", 1) for i, t in enumerate([*ODD, "twice", "twice"], 10_001)], docs.schema)
    write_token_files(docs.union(odd), tokenizer_file, 1, f"{workdir}/store", file_tokens=3000)
    texts = by_id | dict(enumerate([*ODD, "twice", "twice"], 10_001))
    encode, start = Tokenizer.from_file(tokenizer_file).encode, 0
    got = sorted(read_token_files(spark, f"{workdir}/store").collect())
    assert [r.doc_id for r in got] == sorted(texts)
    ids = {d: [*encode(texts[d] or "", add_special_tokens=False).ids, 1] for d in sorted(texts)}
    for row in got:
        assert (row.start, array("I", bytes(row.tokens)).tolist()) == (start, ids[row.doc_id])
        start += len(ids[row.doc_id])
    rare = ids[10_001][0]
    found = {tuple(r) for r in find_token(spark, f"{workdir}/store", rare).collect()}
    assert found == {(d, p) for d in ids for p, token in enumerate(ids[d]) if token == rare}
    names = os.listdir(f"{workdir}/store/files")
    assert len(names) > 3
    file = TokenFile.open(f"file:{workdir}/store/files/{min(names)}")
    assert file.tokens[int(file.starts[1]) - 1] == 1


def test_new_words_share_texts(tokenizer_file):
    """Words of letters go to a tokenizer that marks their ends in a few long texts, and get the same ids."""
    words = [f"{a}{b}ßé{c}" for a in "aBcÑ" for b in "xyzλ" for c in "mnoΣ"] + ["e\u0301a", "C#", "don't", "x1y", "<|endoftext|>"]
    encoder, whole = WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8")), Tokenizer.from_file(tokenizer_file)

    class Counted:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    ids, sizes = encoder.encode(pa.array([" ".join(words), *words]))
    expected = [whole.encode(t, add_special_tokens=False).ids for t in [" ".join(words), *words]]
    assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), list(map(len, expected)))
    if encoder.by_word:
        assert encoder.tokenizer.texts < 10


def test_no_texts(spark, nothing, tokenizer_file, workdir):
    write_token_files(nothing, tokenizer_file, 1, f"{workdir}/store")
    assert read_token_files(spark, f"{workdir}/store").collect() == []
    assert find_token(spark, f"{workdir}/store", 1).collect() == []


def test_rows_without_an_id_come_first(spark, tokenizer_file, workdir):
    rows = spark.createDataFrame([(None, "one"), (2, "two two"), (2, "two"), (None, None)], "doc_id int, text string")
    write_token_files(rows, tokenizer_file, 1, f"{workdir}/store")
    got = read_token_files(spark, f"{workdir}/store").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 2, 2]


def test_all_documents(spark, data_dir):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode_batch
    rows = sorted(spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    start, expected = 0, []
    for row, found in zip(rows, encode([r.text or "" for r in rows], add_special_tokens=False)):
        ids = array("I", [*found.ids, 1])
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_token_ids(spark, f"{data_dir}/odd").collect())) == expected
