import os

import pytest

# Python workers import the package from this copy.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

PASSAGE = " ".join(f"passage{i} word{i * 7 % 13}" for i in range(60))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: nulls, empty and odd texts, copies, near copies, repeated rows and a clashing column."""
    body = " ".join(f"term{i * i % 997}" for i in range(400))
    texts = [
        None, "", " \t\n", "a", body, body, body.replace(" ", "\n "), body + " end", "x " + PASSAGE + " y", "Ünï " + PASSAGE + " çé",
        "a" * 3000, "ab " * 900, "mail me: joe.doe@example.com or +44 20 7946 0958; card 4111 1111 1111 1111, ip 10.0.0.256 10.0.0.25",
        "🙂 iban GB82 WEST 1234 5698 7654 32", "don't STOP, it's <|endoftext|> À", "1.2.3.4.5.6.7.8 a@b.com_x@y.org", "...", "12345",
    ]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(4, body, None, None), (None, body, "en", 1), (99, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash long").repartition(3).persist()
