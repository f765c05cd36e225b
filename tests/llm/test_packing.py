import os
import shutil
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_bins_hold_every_piece_once(sizes):
    bins = packing.pack(np.array(sizes, dtype=np.int64), 100)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(0 < sum(sizes[i] for i in b) <= 100 for b in bins)
    if sizes:
        assert packing.fewest_bins(np.array(sizes), 100) <= len(bins)


def test_search_improves_on_best_fit():
    # best fit needs three bins here; exchanging pieces gives two full ones
    sizes = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 10, 10])
    sizes = np.concatenate([sizes, [200 - sizes.sum()]]) if sizes.sum() < 200 else sizes
    found = [np.random.default_rng(s).integers(20, 50, 200) for s in range(5)]
    assert any(len(packing.pack(x, 100)) < len(packing._best_fit(x, 100)) for x in found)
    assert len(packing.pack(sizes, 100)) == 2


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_pieces_match_the_tokenizer(spark, small_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    # made-up odd texts: nulls, special strings, odd spaces, contractions, combining marks, one long text
    odd = [(-1, None), (-2, ""), (-3, " a\x1cb c\td  \r\n<|endoftext|>x it's 'tis é ́x 42nd!?"), (-4, "long words here " * 3000), (-4, "again")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    rows = packing.pack_documents(docs.selectExpr("*", "1 as length", "2 as offset"), PATH, 256).collect()
    expected = []
    for doc_id, text in docs.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected += [(doc_id, k, s, len(p := ids[s : s + 256]), zlib.crc32(p.tobytes())) for k, s in enumerate(range(0, len(ids), 256))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for used in places.values():
        ends = np.cumsum([n for _, n in sorted(used)])
        assert [o for o, _ in sorted(used)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_workers_give_back_the_memory_of_words(spark, tmp_root):
    own = shutil.copy(PATH, tmp_root)  # workers keep words by path, and other tests use the first one
    docs = spark.range(0, 2000, 1, 8).selectExpr("id as doc_id", "concat('word', id, ' again') as text")

    def held(batches):
        for _ in batches:
            yield pd.DataFrame({"words": [len(packing._word_ids(own)) + len(packing._word_ids(own)._before)]})

    def most():
        return max(r.words for r in spark.range(0, 32, 1, 32).mapInPandas(held, "words long").collect())

    pieces = packing.token_pieces(docs, own, 2048, keep_words=False).collect()
    assert most() == 0
    assert sorted(pieces) == sorted(packing.token_pieces(docs, own, 2048).collect())
    assert most() > 0
