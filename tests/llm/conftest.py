import pytest

WORDS = "stone river cloud amber quiet lantern meadow copper willow harbor velvet thunder maple ember frost".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up texts of ``n`` words that depend on ``seed`` alone."""
    import random

    def make(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and repeated texts, a long one, and columns whose names the operators use themselves."""
    texts = [None, "", "one", "one", "two  words", "two\twords", prose(1, 30), prose(1, 30), prose(2, 3000), "é\U0001f600 <|endoftext|> x"]
    rows = [(k, t, "row", 7, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int, score double")
