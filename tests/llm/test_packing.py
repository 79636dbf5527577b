import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from vitrina.llm import packing


def test_every_token_lies_in_one_place(documents):
    rng = np.random.default_rng(4)
    texts = [None, "", "a", "x <|endoftext|> y", "é  tab\t\n\n  end  ", "I'll  go 12345"]
    texts += [" ".join(rng.choice(["alpha", "beta,", "gamma\n", "12", "delta-x"], rng.integers(1, 3000))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(7, texts[7])]
    pieces = packing.pack(documents(*rows)).toPandas()
    plain = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for doc, text in rows[:20]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        mine = pieces[pieces.doc_id == doc].drop_duplicates("start").sort_values("start")
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
        for p in mine.itertuples():
            assert zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    assert (pieces.doc_id == 7).sum() == 2 * pieces[pieces.doc_id == 7].start.nunique()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 2048
    assert pieces.length.sum() > 0.9 * 2048 * pieces.sequence_id.nunique()
    assert packing.pack(documents((1, "a")).limit(0)).count() == 0


def test_plan_meets_the_demand_with_few_sequences():
    demand = np.zeros(128, np.int64)
    demand[[43, 41, 39, 63, 99]] = [400, 300, 300, 250, 100]
    plan = packing.sequence_plan(demand)
    held = np.zeros(128, np.int64)
    for pattern, times in plan:
        assert sum(c * n for c, n in pattern.items()) <= 128
        for c, n in pattern.items():
            held[c - 1] += n * times
    assert (held == demand).all()
    assert sum(times for _, times in plan) <= 1.1 * (demand * np.arange(1, 129)).sum() / 128


def test_very_long_runs_of_blanks(documents):
    texts = [" " * 3_000_000 + "x", "\n" * 1_500_000]
    pieces = packing.pack(documents(*enumerate(texts))).toPandas()
    plain = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for doc, text in enumerate(texts):
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        mine = pieces[pieces.doc_id == doc]
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
