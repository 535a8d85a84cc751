import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from urbanflow.llm import piece_codec


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_ids_equal_those_of_the_library(path, library, rng):
    codec = piece_codec.codec(path)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000, 7)]
    # made-up characters and marks that meet in no real text
    odd = ["a", "th", " ", "  ", "\n", "\t", "1", "²", ".", "==", "é", "é", "日", "😀", "▁", "\0", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(some, k=rng.randint(0, 20))) for some in (pieces, odd) for _ in range(4000)]
    texts += [start + " " * n + end for n in range(40) for start in ("", "b") for end in ("", "the", "日", "=")]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert codec.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(path, library, rng):
    codec = piece_codec.codec(path)
    for _ in range(8000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(259), rng.randrange(3)]) for _ in range(rng.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_texts_of_a_table(spark, library, odd_documents):
    extra = spark.createDataFrame([(9001, None, "x"), (9002, "", "x"), (None, "a  b", "x"), (9003, "word " * 200_000, "x"), (9003, "again", "x")],
                                  "doc_id bigint, text string, ids string")
    docs = odd_documents.selectExpr("doc_id", "text", "lang as ids").union(extra)
    encoded = piece_codec.encode_texts(docs)
    got = sorted((r["doc_id"] or 0, list(r["ids"]), r["text"]) for r in encoded.withColumn("text", piece_codec.decode_ids(encoded["ids"])).collect())
    assert got == sorted((r["doc_id"] or 0, library.encode(r["text"] or ""), r["text"] or "") for r in docs.collect())
    assert piece_codec.encode_texts(docs.limit(0)).count() == 0
