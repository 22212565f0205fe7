import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def odd_docs(spark):
    """Made-up texts: null, empty, blank, repeated rows, a long one, and a clashing extra column."""
    rows = [(1, None, "a", 1), (2, "", "a", 1), (3, " \n\t ", None, 1), (4, "One two. Three", "b", 1), (4, "One two. Three", "b", 1),
            (5, "word " * 30_000, "b", 1), (6, "x\x0by <|endoftext|> Ünï J̌", None, 1), (None, "no id here", "a", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
