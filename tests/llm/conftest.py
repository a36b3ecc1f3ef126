import random

import pytest

WORDS = "amber birch cedar delta ember frost grove haven inlet jewel knoll lemon maple north ocean pearl".split()


def passage(rng, words):
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(words))


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: copies, near copies, shared passages, repeats within a text, null, empty and tiny texts."""
    rng = random.Random(5)
    shared, base = passage(rng, 90), [passage(rng, rng.randint(5, 400)) for _ in range(30)]
    texts = [*base, base[3], base[3] + " ", base[4].upper(), base[5] + " end", None, "", " \n\t", "a", "A b", "a  b\r\n c",
             "start\n" + shared + "\nend", "other\n\n" + shared + "\nlast " + base[6], "x" * 3000, "ab" * 900,
             base[7] + "\n" + base[7], "été 中文 \U0001f600 <|endoftext|> it's", passage(rng, 3000)]
    return [(i * 7 % 101, text, ["en", "fr", None][i % 3], [None, "b", "a", "", "c"][i % 5 if i % 2 else 1], -1)
            for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string, n_removed int").repartition(3)


@pytest.fixture(scope="session")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)
