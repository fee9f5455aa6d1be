"""Piece encoding against the SentencePiece library, and token counts against a plain search."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from coursepulse.llm.piece_encoding import Encoder, document_pieces, encode
from coursepulse.llm.pieces import Chunks, Vocabulary, default_model
from coursepulse.llm.token_counts import UnigramCounter, count_tokens

TEXTS = ["Hello  world\n a b ", " x", "a　ﬁ  \t", "", "   ", "日本語 été 𝄞𝄞 done", None, "<s> </s> <unk> <0x0A>", "a\0b",
         "antidisestablishmentarianism " * 3, "\n\n\n", "the " * 20_000 + "end", "x" * 3000, "=" * 5001 + " " * 77]
LITERAL = "a ▁ sign, ▁▁twice"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def random_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice("aeinrst  \nTh.é語") for _ in range(rng.randrange(80))) for _ in range(n)]


def test_without_dropout_it_is_the_library_encoding(vocabulary):
    texts = [t or "" for t in TEXTS] + random_texts(300)
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert Encoder(vocabulary, dropout=0).encode(pa.array(texts)).to_pylist() == model.encode(texts)


@pytest.mark.parametrize("dropout", [0, 0.1, 0.7, 1])
def test_round_trip(vocabulary, dropout):
    texts = TEXTS + [LITERAL] + random_texts(200)
    encoder = Encoder(vocabulary, dropout=dropout)
    assert encoder.decode(encoder.encode(pa.array(texts))).to_pylist() == [t or "" for t in texts]


def test_seed_decides_the_spelling(vocabulary):
    texts = pa.array(["international understanding of representations"] * 2 + random_texts(50))
    first, again, other = (Encoder(vocabulary, 0.3, seed).encode(texts).to_pylist() for seed in (1, 1, 2))
    assert first == again != other
    assert first[0] == first[1] == Encoder(vocabulary, 0.3, 1).encode(texts.slice(1, 1)).to_pylist()[0]
    many = Encoder(vocabulary, 0.3).encode(pa.array(["understanding " * 40])).to_pylist()[0]
    assert len(many) > len(Encoder(vocabulary, 0).encode(pa.array(["understanding " * 40])).to_pylist()[0])


def test_every_occurrence_varies_by_itself(vocabulary):
    texts = pa.array(["a " * 2000 + str(i) for i in range(5)])
    for seed in (1, 2, 3):
        for pieces in Encoder(vocabulary, 0.1, seed).encode(texts).to_pylist():
            split = pieces.count(vocabulary.texts.index("a"))
            assert 140 < split < 260
    text = pa.array(["several understandings of one word " * 30])
    encoder = Encoder(vocabulary, 0.1)
    chunks = Chunks.of(text, vocabulary.char_ids)
    alone = encoder._merge(chunks, np.arange(len(chunks.codes)), encoder._occurrences(chunks))[0]
    assert encoder.encode(text).to_pylist() == [alone.tolist()]


def fewest_cost_tokens(text, costs):
    text = "▁" + text.replace(" ", "▁") if text else ""
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        ways = [(best[start][0] + costs[text[start:end]], best[start][1] + 1)
                for start in range(max(0, end - 16), end) if text[start:end] in costs]
        size = len(text[end - 1].encode())
        best.append(min(ways) if ways else (best[-1][0] + 10**9, best[-1][1] + size))
    return best[-1][1]


def test_counts_match_plain_search(vocabulary):
    counter = UnigramCounter(vocabulary)
    texts = [t for t in TEXTS if t is None or len(t) < 3000] + random_texts(300)
    found, _ = counter.count(pa.array(texts))
    assert found.tolist() == [fewest_cost_tokens(t or "", counter.costs_by_text) for t in texts]


@pytest.mark.parametrize("letters", ["aeinrst", "=", "Q7x+"])
def test_long_words(vocabulary, letters):
    rng = random.Random(4)
    text = "".join(rng.choice(letters) for _ in range(20_000))
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert Encoder(vocabulary, 0).encode(pa.array([text, "x"])).to_pylist() == model.encode([text, "x"])
    encoder = Encoder(vocabulary, 0.2)
    varied = encoder.encode(pa.array([text]))
    assert encoder.decode(varied).to_pylist() == [text] and len(varied[0]) > len(model.encode(text))
    assert encoder.encode(pa.array([text])) == varied
    counter = UnigramCounter(vocabulary)
    assert counter.count(pa.array([text, text[:900]]))[0].tolist() == [fewest_cost_tokens(t, counter.costs_by_text) for t in (text, text[:900])]


def test_words_with_one_hash_stay_apart(vocabulary):
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    texts = [one + " " + one.translate({97: 98, 98: 97}), one[:900] + " " + one[900:1800]]
    for dropout in (0, 0.1):
        encoder = Encoder(vocabulary, dropout)
        assert encoder.decode(encoder.encode(pa.array(texts))).to_pylist() == texts


def test_rows_keep_their_order_and_clashing_columns(spark, tmp_path, vocabulary):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, LITERAL, None, None), (0, TEXTS[0], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string, n_tokens long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.lossless and r.n_pieces == len(r.pieces) for r in found)
    counted = count_tokens(docs, UnigramCounter(vocabulary), keep=docs.columns).collect()
    assert [tuple(r)[:4] for r in counted] == rows
    assert encode(docs.limit(0), Encoder(vocabulary)).collect() == []
