"""Token counts, packing and sampled pieces, held against the tokenizer libraries."""
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm import packing
from orchard.llm.packing import Encoder, non_negative_least_squares, pack, pack_documents
from orchard.llm.sampled_pieces import Pieces, decode, encode_sampled, sample
from orchard.llm.token_counts import TokenCounter, token_count

ODD = ["", "  ", "Hello, World's <|endoftext|>x y<|startoftext|>", "ΑΣ ΟΔΟΣ", "H̱i é İstanbul", "a\x1cb\x1fc", "\x85a\xa0b　c",
       "日本語 テスト 123 ½", "<|endoftext", "don't they'LL 'S", "🙂🙂 👨‍👩‍👧", "ǅ ß ẞ ﬁ", "▁a ▁▁ b  c ", "x" * 3000, "..,,!?#*$",
       "İ#, İ CAFÉ! déjà### BIG$$$ Word, wörd'"]


@pytest.fixture
def word_file(tokenizer):
    return tokenizer("word_bpe_49k.json")


def test_counts_equal_the_library(docs_of, word_file, spark, sf0001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    library, counter, encoder = Tokenizer.from_file(word_file), TokenCounter(word_file), Encoder(word_file)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids)
        assert encoder.encode([text])[0] == np.array(ids, "<u4").tobytes()
    df = docs_of([(1, None), (2, "two words"), (2, "two words")]).select(token_count(F.col("text"), word_file))
    assert [r[0] for r in df.collect()] == [0, 2, 2]
    assert docs_of([]).select(token_count(F.col("text"), word_file)).count() == 0


def test_other_tokenizers_encode_whole_texts(tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    assert Encoder(path).encode(["two  words"])[0] == np.array(Tokenizer.from_file(path).encode("two  words").ids, "<u4").tobytes()


def test_frequent_words_are_encoded_once(word_file, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 40)
    encoder, asked = Encoder(word_file), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    letters = "abcdefghijklmnopqrst"
    for letter in letters:  # each text adds words, and every other one holds "Often," again
        encoder.encode([" ".join(letter + x for x in letters[:12])])
        encoder.encode(["Often, often OFTEN!"])
    assert " ".join(asked).split().count("often") == 1


def test_capitals_stay_capitals_in_special_tokens(word_file):
    texts = ["a<|ENDOFTEXT|>b", "A<|endoftext|>B", "it'S b'll'x 9Th CAF\u00c9's \u0178\u00b5\u00aa\u2019T", "E\u0301 \u03a3\u03a3 \u0130x", "\u0100b \u4e2d"]
    library = Tokenizer.from_file(word_file)
    assert Encoder(word_file).encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_least_squares_meets_the_optimum():
    random = np.random.default_rng(0)
    a, b = random.random((8, 5)), random.random(8)
    x = non_negative_least_squares(a, b, 5000)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope @ x) < 1e-6


@pytest.mark.parametrize("lengths", [[], [1], [64], [64] * 3, [1] * 500, [63, 1, 200, 7], [30, 34, 33] * 40])
def test_pack_places_each_token_once(lengths):
    sequences = pack(lengths, 64)
    pieces = defaultdict(list)
    for sequence in sequences:
        size = sum(n for *_, n in sequence)
        assert size <= 64 and size & (size - 1) == 0
        for i, start, n in sequence:
            pieces[i].append((start, n))
    for i, total in enumerate(lengths):
        at = 0
        for start, n in sorted(pieces[i]):
            assert start == at and n > 0
            at += n
        assert at == total
    assert sum(sum(n for *_, n in s) < 64 for s in sequences) <= 6


def test_pack_documents(docs_of, word_file):
    rows = [(i, f"word{i} " * (i * 37 % 400)) for i in range(60)] + [(100, None), (101, ""), (None, "no id"), (3, "again")]
    df = pack_documents(docs_of(rows), word_file, end_id=2, window=256)
    library, found, sequences = Tokenizer.from_file(word_file), defaultdict(bytes), defaultdict(list)
    for r in df.orderBy("id", "start").collect():
        assert len(r.ids) == 4 * r.length
        found[r.id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        if i != 3:
            want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
            assert zlib.crc32(found[i]) == zlib.crc32(want)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(docs_of([]), word_file, 2).count() == 0


def test_sampled_pieces_spell_the_text(docs_of, tokenizer):
    path = tokenizer("piece_bpe_32k.model")
    rows = [*enumerate(ODD), (50, None), (3, ODD[3])]
    df = docs_of(rows).select("doc_id", "text", encode_sampled(F.col("text"), F.col("doc_id"), path).alias("cut"))
    df = df.select("doc_id", "text", "cut.*")
    got = df.select("doc_id", "text", "ids", "lossless", decode(F.col("ids"), path).alias("back")).collect()
    assert len(got) == len(rows) and all(r.lossless and r.back == (r.text or "") for r in got)
    assert len({tuple(r.ids) for r in got if r.doc_id == 3}) == 1
    assert docs_of([]).select(encode_sampled(F.col("text"), F.col("doc_id"), path)).count() == 0


def test_draws_follow_the_weights_of_all_segmentations(tokenizer):
    pieces, word = Pieces(tokenizer("piece_bpe_32k.model")), b" seen"
    weight = defaultdict(float)
    for i, piece in enumerate(pieces.by_id):
        if piece and word.find(piece) >= 0:
            weight[piece] = pieces.weight[i]

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if weight[rest[:n]]:
                for more, w in ways(rest[n:]):
                    yield (rest[:n], *more), weight[rest[:n]] * w

    chances = dict(ways(word))
    draws = sample(["seen"] * 40_000, np.arange(40_000), pieces)
    counts = defaultdict(int)
    for ids in draws:
        counts[tuple(pieces.by_id[i] for i in ids)] += 1
    for way, w in chances.items():
        assert counts[way] / 40_000 == pytest.approx(w / sum(chances.values()), abs=0.01)
