"""Small made-up documents with copies, near copies, shared passages and odd rows."""

import os
import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "first string, component string, key string, site string, __pid int")
VOCABULARY = ["".join(random.Random(n).choices("abcdeghilmnoprstu", k=2 + n % 7)) for n in range(600)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="session")
def rows():
    texts = [" ".join(prose(n, 60 + 5 * n)) for n in range(30)]
    passage = " ".join(prose(99, 60))
    texts += [f"{' '.join(prose(200 + n, 40))}\n{passage}\n{' '.join(prose(300 + n, 30))}" for n in range(5)]
    texts += [texts[3]] * 4
    for n in range(12):  # ever more words changed
        words = texts[20].split()
        for k in range(0, 3 * n):
            words[(k * 17) % len(words)] = f"new{n}x{k}"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "ONE", "two words", "Two  Words", "Ä ß\x1c日本 it's 12,5 <|endoftext|>\r\n\r\n  x", "la " * 300,
              " ".join(prose(500, 40_000)), "### $$$ %%% " * 80]
    made = [(n, t, ("en", "fr")[n % 2], f"s{n % 3}", len(t or "")) + ("x",) * 4 + (1,) for n, t in enumerate(texts)]
    return [*made, made[0], (None, texts[1], None, None, None) + (None,) * 5]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
