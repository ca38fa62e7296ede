"""Rare, mixed and unlabelled languages, and benchmarks matched in several parts."""

import pyarrow as pa

from lakeshift.llm import decontamination, language_id

THAI = "ประเทศไทยมีวัฒนธรรมที่หลากหลายและอาหารที่อร่อยมาก ผู้คนชอบเดินทางไปทะเลในวันหยุด"
RUSSIAN = "Вчера вечером мы долго гуляли по старому городу и говорили о книгах, которые читали в детстве."
FINNISH = "Eilen illalla kävelimme pitkään vanhassa kaupungissa ja puhuimme kirjoista, joita luimme lapsena."
GIBBERISH = "xqzv kjwq zzxk vqpw jxqk wvzq qkxj zpqv xwjk qzvx kqjw vxzq"


class Part:
    """Stands for a broadcast part of the benchmark."""

    def __init__(self, value):
        self.value = value


def prose(letters, n=40):
    return " ".join(letters[i % 5 :] + letters[: i % 7] for i in range(n))


def test_a_rare_language_is_learnt(spark):
    # Made-up languages with letters of their own.
    rows = [(i, prose("abcdefgh", 4), "common") for i in range(10_000)] + [(10_000, prose("qrstuvwx", 30), "rare")]
    learnt = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert learnt.languages == ["common", "rare"]
    found = language_id.identify_languages(spark.createDataFrame([(1, prose("qrstuvwx", 9))], "doc_id long, text string"), learnt)
    assert found.first().language == "rare"


def test_a_text_may_mix_more_than_three_languages(spark):
    alphabets = ["abcdefgh", "ijklmnop", "qrstuvwx", "yz012345", "ABéèàùçô"]
    rows = [(i, prose(letters), str(i)) for i, letters in enumerate(alphabets)]
    learnt = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    shares, _ = learnt.mixtures(pa.array([" ".join(map(prose, alphabets)), prose(alphabets[2])]))
    assert [int((row > 0).sum()) for row in shares] == [5, 1]


def test_languages_without_labels_stay(spark, data_dir):
    learnt = language_id.learn_languages(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    table = spark.createDataFrame(list(enumerate([THAI, RUSSIAN, FINNISH, GIBBERISH])), "doc_id int, text string")
    assert [r.doc_id for r in language_id.keep_identified(table, learnt).orderBy("doc_id").collect()] == [0, 1, 2]


def test_texts_of_a_batch_share_each_part(monkeypatch):
    built = []

    class Counted(decontamination.ItemAutomaton):
        def __init__(self, items, window):
            built.append(items)
            super().__init__(items, window)

    monkeypatch.setattr(decontamination, "ItemAutomaton", Counted)
    parts = [Part([("a", "one two three")]), Part([("b", "three four five")])]
    texts = [b"one two three four five".split(), b"nothing here".split()] * 25
    hits = decontamination._hits(texts, parts, 3)
    assert len(built) == 2
    assert hits[0] == ([(0, 5)], {"a", "b"}) and hits[1] == ([], set())
