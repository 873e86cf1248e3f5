"""Small documents that the tests of the text jobs share."""

from __future__ import annotations

import os
import random

import pytest

#: Columns with names that operators also use inside, which must not get in their way.
SCHEMA = ("doc_id long, text string, source string, size long, row string, key long, doc string, copies int, kept boolean, "
          "component_id long, n_words long, host string, bits long")
_REST = (1, "r", 2, "d", 3, True, 4, 5, "h", 6)


def make_docs(spark, texts, sources=("a", "b", None)):
    """Documents numbered from 0, with further columns."""
    rows = [(i, t, sources[i % len(sources)], *_REST) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts() -> list:
    """Made-up texts: distinct ones, copies, near copies, shared passages and lines, nulls and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
    vocabulary = [word() for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, line = prose(20), prose(12).capitalize()
    found = [prose(draw.randint(60, 160)) for _ in range(30)]
    found += [found[0], found[0], found[1].upper(), found[2] + " end", found[3].replace(" ", "\n", 3)]
    found += [f"{prose(20)} {shared} {prose(20)}" for _ in range(4)]
    found += [f"{prose(30)}\n{line}\n{prose(30)}" for _ in range(4)]
    found += [None, "", " \n\t ", "x", "é ü z   𝒳", "a b", "<|endoftext|> in a text", "  two  spaces \n here ", "### $$$ %%%"]
    found.append(" ".join(["spam eggs ham"] * 40))
    found.append(prose(30_000))
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    return make_docs(spark, texts).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
