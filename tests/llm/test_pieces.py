import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as protocol

from txweave.llm import pieces

TEXTS = ["", " ", "\n", "  two  spaces  ", "The cat sat on the mat.", "a\n\n b\n", "tab\tand\r\nreturn", "naïve Ünïcödé ¿qué?",
         "a▁b ▁ ▁▁c", "日本語 と 🙂🙂 emoji", "<s> </s> <0x0A>", "x" * 5_000, "ꙮ rare ꙮꙮ", "de la ciónueíó, den schüng"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.from_model(pieces.default_model())


def unigram_model(vocabulary):
    """The library's own Viterbi over the same pieces and scores."""
    model = protocol.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = protocol.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score or 0.0
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_ids_equal_the_library_in_unigram_mode(vocabulary):
    model, encoder = unigram_model(vocabulary), pieces.Encoder(vocabulary)
    for text in TEXTS:
        # The library turns this sign into a space, and long repeats have many equally good ways.
        if pieces.SPACE not in text and len(text) < 1_000:
            assert encoder.encode([text])[1].tolist() == model.encode(text), text


def test_round_trip_of_odd_rows(spark, vocabulary):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r["decoded"] for r in found] == [t or "" for _, t, _ in rows]
    assert found[0]["token_ids"] == [] and found[4]["token_ids"] == found[-1]["token_ids"]
    assert pieces.encode_and_verify(docs.limit(0)).count() == 0
    assert pieces.encode_and_verify(docs).filter(~F.col("lossless")).count() == 0


def test_forgetting_chunks_changes_nothing(vocabulary, monkeypatch):
    whole = pieces.Encoder(vocabulary)
    expected = [whole.encode([text])[1].tolist() for text in TEXTS * 2]
    monkeypatch.setattr(pieces, "REMEMBERED_CHARACTERS", 2)
    monkeypatch.setattr(pieces, "CHUNKS_AT_ONCE", 3)
    forgetful = pieces.Encoder(vocabulary)
    assert [forgetful.encode([text])[1].tolist() for text in TEXTS * 2] == expected


def test_table_query(spark, data_dir):
    found = pieces.document_pieces(spark, os.path.join(data_dir, "sf0.001"))
    assert found.filter("lossless").count() == found.count() > 0
