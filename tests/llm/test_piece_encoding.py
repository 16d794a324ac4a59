import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from postlake.llm.piece_encoding import MODEL_NAME, PieceTransducer, decoded, encoded

TEXTS = [
    "", "  ", " a", "   leading  double   spaces    x ", "tab\tnew\n\nline\r\n", "漢字かな😀 é​", "12345 3.14", "a" * 60, "<s> </s> <0x0A> ", "-----====", " " * 21,
    "aaaaaaa bbbbbbb hellohellohello the thethethe", "Donaudampfschifffahrtsgesellschaft übermäßig", "x" * 3000 + " end",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def test_ids_equal_those_of_the_library(model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    transducer, library = PieceTransducer(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert transducer.decode(ids) == text


def test_unigram_model_takes_the_best_scored_path():
    spec = sentencepiece_model_pb2.ModelProto()
    spec.trainer_spec.model_type = 1
    spec.normalizer_spec.name, spec.normalizer_spec.remove_extra_whitespaces = "identity", False
    pieces = [("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3.5, 1), ("▁a", -4, 1), ("ab", -4.2, 1), ("aba", -9, 1), ("▁ab", -7, 1), ("ba", -5, 1)]
    for piece, score, kind in pieces:
        spec.pieces.add(piece=piece, score=score, type=kind)
    model = spec.SerializeToString()
    transducer, library = PieceTransducer(model), SentencePieceProcessor(model_proto=model)
    for text in ["a", "ab", "aba", "abab bab", "baba  ab", "bbaab"]:
        assert transducer.encode(text).tolist() == library.encode(text), text


def test_tables_round_trip(spark, model_path):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    df = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (99, None)]], "doc_id long, text string, token_ids string")
    got = decoded(encoded(df, model_path), model_path)
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([*rows, (99, "")], key=str)
    assert encoded(df, model_path).where("NOT round_trip").count() == 0
    assert encoded(df.limit(0), model_path).count() == 0
