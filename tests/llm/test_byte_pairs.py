"""Byte-pair ids against the tokenizers library, and the lexicon against a plain dictionary."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coursepulse.llm.byte_pairs import BytePairs, default_model, document_byte_pairs
from coursepulse.llm.lexicon import Lexicon

TEXTS = ["Hello  world's end, they'll say it's done\n\n a'b 'sun '' 'reads", "", None, " ", "\t\n x", "a  b  　c 'S",
         "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoft", "日本語 été 𝄞𝄞 ١٢٣ ½x", "don't", "'", "x'", "'s", "we've 'vex 've",
         "\0\x1c\x1f\x85 end", "=" * 3001, "ab" * 2000 + " " * 99, "՘⾡d\U000323af\U0010ffff ", "if'd", " 's", "! 's!'t"]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.load()


def random_texts(n):
    rng = random.Random(5)
    letters = "aeinrst'''lvmd  \n\tTh.é語1² !"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("known", [(), (b"Hello", b" world", b"'s", b"the")])
def test_ids_and_texts_are_those_of_the_library(pairs, known):
    lexicon = Lexicon.build((word, pairs.merge(word)) for word in sorted(known))
    texts = TEXTS + random_texts(3000)
    library = Tokenizer.from_file(default_model())
    plain = [text or "" for text in texts]
    expected = [found.ids for found in library.encode_batch(plain, add_special_tokens=False)]
    ids = pairs.encode(pa.array(texts), lexicon)
    assert ids.to_pylist() == expected
    assert pairs.decode(ids).to_pylist() == plain
    broken = [[100, 250], [50256, 200], [], [i for ids in expected[:5] for i in ids[::2]]]
    assert pairs.decode(pa.array(broken, pa.list_(pa.int32()))).to_pylist() == library.decode_batch(broken, skip_special_tokens=False)


def test_characters_are_of_the_kind_the_library_has(pairs):
    rng = random.Random(6)
    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000]
    texts = [f"a{chr(p)}1{chr(p)} {chr(p)}!{chr(p)}" for p in [*range(0x3100), *rng.sample(points, 20_000)]]
    split = Tokenizer.from_file(default_model()).pre_tokenizer.pre_tokenize_str
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    begins, at = [], 0
    for text in texts:
        sizes = [len(word.encode()) for word in (text[s:e] for _, (s, e) in split(text))]
        begins += [at + sum(sizes[:i]) for i in range(len(sizes))]
        at += sum(sizes)
    assert pairs.words(data, offsets).tolist() == begins


def test_one_very_long_word(pairs):
    rng = random.Random(7)
    word = "".join(rng.choice("abcdefghijkl") for _ in range(300_000))
    expected = Tokenizer.from_file(default_model()).encode(word).ids
    assert pairs.merge(word.encode()) == expected


def test_words_merged_together_are_merged_alike(pairs):
    rng = random.Random(9)
    words = [bytes(rng.choice(b"aaab intherg\xc3\xa9\n") for _ in range(rng.randrange(1, 30))) for _ in range(3000)] + [b"a" * 64]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(word) for word in words])
    ids, counts = pairs.merge_short(data, np.concatenate(([0], ends[:-1])), ends)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [pairs.merge(word) for word in words]


def test_lexicon_is_a_dictionary_and_shares_endings():
    rng = random.Random(8)
    words = sorted({bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 8))) for _ in range(2000)})
    lexicon = Lexicon.build((word, [i, i + 1]) for i, word in enumerate(words))
    asked = words + [bytes(rng.choice(b"abcd") for _ in range(rng.randrange(10))) for _ in range(500)]
    data = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum([len(word) for word in asked])
    starts = np.concatenate(([0], ends[:-1]))
    assert lexicon.find(data, starts, ends).tolist() == [words.index(word) if word in words else -1 for word in asked]
    assert lexicon.ids[lexicon.starts[7]:lexicon.starts[8]].tolist() == [7, 8]
    doubled = Lexicon.build((word + b"ing", [1]) for word in words)
    assert len(doubled.accepts) <= len(lexicon.accepts) + 4
    assert Lexicon.build([]).find(data, starts, ends).tolist() == [-1] * len(asked)


def test_rows_with_clashing_columns(spark, tmp_path, pairs):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, encoded int").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(default_model())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert sorted(map(tuple, document_byte_pairs(spark, str(tmp_path)).collect())) == sorted(expected)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_byte_pairs(spark, f"{tmp_path}/none").collect() == []
