"""Token ids, their store, packing and counts under edits, against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import packing, token_counts, token_store
from shelfcast.llm.storage import new_folder
from shelfcast.llm.tokens import Encoder

from .conftest import make_docs


@pytest.mark.parametrize("file", ["byte_tokenizer", "word_tokenizer"])
def test_encoder_gives_the_tokenizers_ids(file, texts, request):
    path = request.getfixturevalue(file)
    plain, encoder = Tokenizer.from_file(path), Encoder(path)
    for text in texts:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_new_words_are_encoded_together(byte_tokenizer):
    """White space within and around words, and characters that stand for a space in vocabularies, made up for the test."""
    encoder = Encoder(byte_tokenizer)
    calls, encode = [], encoder.tokenizer.encode_batch_fast

    class Counted:
        def __getattr__(self, name):
            return getattr(Tokenizer.from_file(byte_tokenizer), name)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return encode(texts, **options)

    encoder.tokenizer = Counted()
    for text in ("x " + " ".join(f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)), "a  b", "a\n b c\n \nd  e  ", "  z", "t\ty \u0120 q\u0120 r ", "i\u00a0j k\u00a0 l"):
        assert encoder.encode(text) == encoder.whole(text)
    assert len(calls) < 30


@pytest.mark.parametrize("file", ["byte_tokenizer", "word_tokenizer"])
def test_words_of_many_texts_are_looked_up_together(file, texts, request):
    encoder = Encoder(request.getfixturevalue(file))
    texts = [x or "" for x in texts] + ["", " ", " one two", "one  two", "a\n b", *[f"the same words, number {i}" for i in range(50)]]
    expected = [len(encoder.whole(x)) // 4 for x in texts]
    encoder.encode("two words")
    asked, knowing = [], encoder._knowing
    encoder._knowing = lambda words: asked.extend(words) or knowing(words)
    assert encoder.count(texts).tolist() == expected
    assert asked.count("same") == 1 and encoder.count([]).tolist() == []


def test_planes_round_trip():
    for ids in ([], [0], [1, 2**32 - 1, 7] * 99):
        assert token_store.from_planes(token_store.to_planes(np.array(ids, np.uint32))).tolist() == ids


def test_store_returns_every_document_in_order(spark, docs, texts, byte_tokenizer):
    path = new_folder(spark, "test-tokens")
    token_store.write_tokens(docs, path, byte_tokenizer, end_id=2, chunk_ids=500, block_ids=64)
    found = sorted(token_store.read_tokens(spark, path).collect())
    plain, start = Tokenizer.from_file(byte_tokenizer), 0
    assert [x.doc_id for x in found] == list(range(len(texts)))
    for row, text in zip(found, texts):
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    index = spark.read.parquet(f"{path}/index").orderBy("start").collect()
    assert len(index) > 3 and index[-1].start + index[-1].n_ids == start


def test_empty_store(spark, no_docs, byte_tokenizer):
    path = new_folder(spark, "test-tokens")
    token_store.write_tokens(no_docs, path, byte_tokenizer, end_id=2)
    assert token_store.read_tokens(spark, path).count() == 0


def test_packing_places_every_token_once(spark, docs, no_docs, texts, word_tokenizer):
    found = packing.pack_documents(docs.union(docs.where("doc_id = 3")), word_tokenizer, 1, capacity=256).toPandas()
    plain = Tokenizer.from_file(word_tokenizer)
    for doc, rows in found[found.doc_id != 3].groupby("doc_id"):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        rows = rows.sort_values("piece")
        assert rows.length.tolist() == [len(ids[i: i + 256]) for i in range(0, len(ids), 256)]
        assert rows.ids_crc32.tolist() == [zlib.crc32(np.array(ids[i: i + 256], "<u4")) for i in range(0, len(ids), 256)]
    assert found.doc_id.nunique() == len(texts) and (found.doc_id == 3).sum() % 2 == 0
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist() and rows.length.sum() <= 256
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 256) + 1
    assert packing.pack_documents(no_docs, word_tokenizer, 1, capacity=256).count() == 0


def test_sum_of_squares_fills_bins():
    lengths = np.random.default_rng(1).integers(1, 61, 3000)
    bins, offsets = packing.sum_of_squares(lengths, 100)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 100 and len(filled) <= lengths.sum() / 100 * 1.01 + 1
    assert len(set(zip(bins.tolist(), offsets.tolist()))) == len(lengths)


def test_tree_counts_like_the_tokenizer_after_edits(texts, byte_tokenizer):
    encoder, draw = Encoder(byte_tokenizer), random.Random(3)
    for text in [x or "" for x in texts]:
        tree = token_counts.TokenTree.of(text, encoder)
        for _ in range(5):
            at, removed = draw.randint(0, len(text) + 1), draw.choice([0, 1, 9, 400])
            inserted = draw.choice(["", " ", "  ab", "\n ", "new words " * 90, "é"])
            expected = text[:at] + inserted + text[at + removed:]
            text, tree, encoded = tree.edit(text, at, removed, inserted, encoder)
            assert text == expected and encoded <= len(inserted) + 2000 or len(text) < 2000
            assert tree.sums[:, 1].tolist() == [len(text), len(encoder.whole(text)) // 4]


def test_recount(spark, byte_tokenizer):
    edits = [(0, "one two three", [(4, 3, "zwei"), (99, 5, "!")]), (1, None, None), (2, None, [(0, 0, "new")]),
             (3, "same", [None, (None, None, None)]), (3, "same", [])]
    docs = spark.createDataFrame(edits, f"doc_id long, text string, edits {token_counts.EDITS}")
    found = token_counts.recount(token_counts.token_trees(docs, byte_tokenizer), byte_tokenizer).toPandas()
    texts = found.sort_values("doc_id").text.tolist()
    assert texts == ["one zwei three!", None, "new", "same", "same"]
    plain = Tokenizer.from_file(byte_tokenizer)
    assert found.n_tokens.tolist() == [len(plain.encode(x or "").ids) for x in found.text]
    empty = token_counts.token_trees(make_docs(spark, []).selectExpr("doc_id", "text", f"cast(null as {token_counts.EDITS}) edits"), byte_tokenizer)
    assert token_counts.recount(empty, byte_tokenizer).count() == 0
