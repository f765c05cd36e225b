import os

import pytest

from martlet.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
# made-up odd texts: blanks, unknown characters, control strings, a long unbroken run
ODD = [None, "", " ", "  a  b\tc\n", "é𝒳梦 <s> </s> <0x41>", "x" * 700 + " y", "    deep", "the same the same", "end  "]


def test_ids_equal_the_library(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(80).collect()]
    codec = pieces.PieceCodec(PATH)
    assert codec.merges
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == codec.model.encode(text or ""), text and text[:50]
        assert codec.decode(ids) == (text or "")


def test_viterbi_equals_a_unigram_model(spark, small_dir, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(open(PATH, "rb").read())
    proto.trainer_spec.model_type = 1
    for i, piece in enumerate(proto.pieces):  # made-up log probabilities
        if piece.type == 1:
            piece.score = -8 - (i * 7919 % 10007) / 3001
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    codec = pieces.PieceCodec(str(tmp_path / "unigram.model"))
    assert not codec.merges
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).collect()]

    def total(ids):
        return sum(codec.model.get_score(int(i)) for i in ids)

    for text, ids in zip(texts, codec.encode(texts)):  # paths of equal score may differ
        expected = codec.model.encode(text)
        assert total(ids) == pytest.approx(total(expected), abs=1e-2) and codec.decode(ids) == text


def test_round_trip_on_a_table(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD + ODD[:3])], "doc_id long, text string").selectExpr("*", "1 as decoded")
    out = pieces.decode_pieces(pieces.encode_texts(docs, PATH), PATH)
    assert all(r.decoded == (r.text or "") for r in out.collect()) and out.count() == len(ODD) + 3
    assert pieces.encode_texts(docs.limit(0), PATH).count() == 0
