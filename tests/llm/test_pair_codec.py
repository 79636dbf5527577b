import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm import pair_codec


@pytest.fixture(scope="module")
def vocabulary():
    return os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"


def texts():
    """Made-up texts: words of few letters, so that merges compete, many scripts, special tokens and odd blanks."""
    draw = random.Random(8)
    letters = [*"aehtinorsl" * 6, *"ABCXYZ0123'-_.!<>|", *"éßñÅİΣς中文字日本́ ​\x1c😀"]
    made = [" ".join("".join(draw.choices(letters, k=draw.randrange(1, 25))) for _ in range(draw.randrange(30))) for _ in range(400)]
    return made + [
        None, "", " \n\t", "a<|endoftext|>B <|startoftext|>", "</w> it's WE'LL", "ha" * 5000, "a" * 3001,
        "x" * 200_000 + " end", "the cat " * 200_000, "tail",
    ]


def test_ids_and_texts_equal_those_of_the_library(vocabulary):
    library, codec, rows = Tokenizer.from_file(vocabulary), pair_codec.PairCodec(vocabulary), texts()
    found = list(codec.encode(rows))
    assert len(found) == len(rows)
    for text, ids in zip(rows, found):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(pair_codec, "REMEMBERED", 10)
    monkeypatch.setattr(pair_codec, "SLICE_CHARS", 50)
    library, codec, rows = Tokenizer.from_file(vocabulary), pair_codec.PairCodec(vocabulary), texts()[:150] * 2
    assert [ids.tolist() for ids in codec.encode(rows)] == [library.encode(t or "", add_special_tokens=False).ids for t in rows]


def test_documents(documents, as_folder, spark, vocabulary):
    library, rows = Tokenizer.from_file(vocabulary), list(enumerate(texts()[-160:]))
    got = {r.doc_id: r for r in pair_codec.document_tokens(spark, as_folder(documents=documents(*rows))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids) and got[i].ids_sha256 == digest(" ".join(map(str, ids)))
        assert got[i].decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_clashing_columns_and_empty_table(documents, vocabulary):
    docs = documents((1, "two words"), (1, "two words")).withColumn("ids", F.lit("x")).withColumn("decoded", F.lit(2))
    rows = pair_codec.decoded(pair_codec.encoded(docs, vocabulary), vocabulary)
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    assert [r.decoded for r in rows.collect()] == ["two</w> words</w>"] * 2
    assert pair_codec.encoded(docs.limit(0), vocabulary).count() == 0
