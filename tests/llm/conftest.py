import random

import pytest

#: Columns of the made-up documents; the last two clash with names the operators use.
SCHEMA = "doc_id long, text string, lang string, n_words string, fingerprint int"


def invented_texts(seed: int = 7) -> list[str | None]:
    """Made-up texts: random words with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéüñ", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rng.choice(words).title() + rng.choice([" ", " ", " ", " ", ".\n", "  ", ", "]) for _ in range(n))

    texts: list[str | None] = [prose(rng.randint(1, 160)) for _ in range(40)]
    passage = prose(45)
    for i in range(0, 12, 2):
        texts.append(texts[i] + passage + texts[i + 1])
        changed = texts[i].split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3], texts[5], None, None, "", "", " \n\t ", "\n\n\n\n\n", "x", "a b\nc", "b" * 3000,
              "na " * 700, "\n".join(["same line here"] * 9), prose(9000), "\x0b\x1c\x85 word wide", "日本語 テキスト 🙂🙂"]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under shuffled ids, over several partitions."""
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    rows = [(i * 3, t, "xx", "clash", 1) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def by_id(docs) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
