"""The tokens equal those of the tiktoken library, and edits keep them so."""

import os
import random
import tracemalloc
import weakref

import pytest
import tiktoken

from rolloutkit.llm import bpe

ODD = ["", "a" * 300, "   \n\n x  ", "don't 1234 !!!??", "日本語🙂 x", "\x00\x01", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as f:
        ranks = bpe.read_ranks(f.read())
    return bpe.Encoder(ranks), tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_whole_texts(library):
    own, other = library
    rng = random.Random(4)
    for text in ODD + ["".join(rng.choices("aabcehinost  ''.!é漢\n01", k=rng.randint(1, 30))) for _ in range(3000)]:
        ids = own.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_edits_and_appends(library):
    own, other = library
    rng, pool = random.Random(5), "ab '\n s1!é  "
    some = lambda n: "".join(rng.choices(pool, k=rng.randint(0, n)))
    for _ in range(400):
        text = bpe.EditableText(own, some(14))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, len(text.text)), some(5))
            assert text.ids() == other.encode_ordinary(text.text)
        text.append("'s more")
        assert text.ids() == other.encode_ordinary(text.text)


def test_documents(spark, rank_file, library):
    docs = spark.createDataFrame([*enumerate(ODD), (None, None), (0, "")], "doc_id long, text string")
    rows = bpe.encode_documents(docs, rank_file).collect()
    assert len(rows) == len(ODD) + 2
    assert all(r.n_tokens == len(library[1].encode_ordinary(ODD[r.doc_id] if r.doc_id else "")) for r in rows)


def test_encoder_lasts_as_long_as_its_ranks(spark, rank_file):
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    encoder = bpe._encoder_for(shared)
    assert bpe._encoder_for(shared) is encoder
    left = weakref.ref(encoder)
    del shared, encoder
    assert left() is None


def test_known_pairs_take_little_room(library):
    encoder = bpe.Encoder(library[0].ranks)
    tokens = list(encoder.tokens)[300:400]
    tracemalloc.start()
    for left in tokens:
        for right in tokens:
            encoder._compatible(left, right)
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 80 * len(tokens) ** 2
