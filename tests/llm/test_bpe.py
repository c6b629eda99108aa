"""BPE against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import Encoder, Vocabulary, decode, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PATH)


def odd_texts():
    """Made-up texts with runs, mixed white space, rare scripts and special marks."""
    rng = random.Random(3)
    signs = ["a", "aaaa", "the ", " don't", "'s", "\n", "\t", "  ", " ", "　", "\x1c", "\x85", "é", "ß", "日本", "🙂",
             "12", "٣", "!?", "<|endoftext|>", "<|endof", "​", "é", "\r\n", " x", "²", "_"]
    return ["", " ", "a" * 999, "<|endoftext|><|endoftext|>", *("".join(rng.choices(signs, k=rng.randint(1, 60)))
                                                                for _ in range(1500))]


def test_ids_and_text_equal_the_tokenizers_library(vocabulary, monkeypatch):
    texts = odd_texts()
    expected = Tokenizer.from_file(PATH)
    for limit in (1 << 19, 50):
        monkeypatch.setattr("tidemark.llm.bpe.SLICE_WORDS", limit)
        ids, counts = Encoder(vocabulary).encode(texts)
        found, at = [], 0
        for n in counts:
            found.append(ids[at:at + n].tolist())
            at += n
        assert found == [e.ids for e in expected.encode_batch(texts, add_special_tokens=False)]
    assert decode(ids, counts, vocabulary) == texts
    assert decode(ids[:1], counts[:1] * 0 + 1, vocabulary) == [expected.decode(ids[:1].tolist())]


def test_columns_pass_through_and_null_is_empty(spark):
    docs = spark.createDataFrame([(1, "Hello world", 7), (1, "Hello world", 7), (None, None, None)],
                                 "doc_id long, text string, ids long")
    rows = decode_ids(encode_texts(docs, PATH), PATH).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.decoded, len(r.ids)) for r in rows] == [
        (None, None, "", 0), (1, "Hello world", "Hello world", 2), (1, "Hello world", "Hello world", 2)]
    assert encode_texts(docs.limit(0), PATH).count() == 0
