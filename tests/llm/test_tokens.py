"""Tokenising, packing and sentence pieces, against the public tokenizer and exact round trips."""

import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import packing, unigram
from ledgerlake.llm.vocabulary import ByteLevelTokenizer, tokenizer_file
from tests.llm.conftest import ODD


def reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("text", [t for t in ODD if t] + ["a\n b", "a \nb", "a\n\n b", "x\n ", "x \n \n y", "  a   b ",
                                  "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext |>"])
def test_word_by_word_encoding_equals_whole_text_encoding(text):
    own = ByteLevelTokenizer(tokenizer_file("byte_bpe_50k.json")).encode(text)
    assert np.frombuffer(own, "<u4").tolist() == reference_tokenizer().encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_token_once_without_gaps(make_docs):
    docs = make_docs(ODD * 8)
    packed = packing.pack(packing.token_pieces(docs, 256), 256).collect()
    tokenizer = reference_tokenizer()
    by_doc, by_sequence = {}, {}
    for row in packed:
        by_doc.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(ODD * 8):
        ids = b"".join(x for _, x in sorted(by_doc[i]))
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids, "<u4").tolist() == expected
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in packed) / (256 * len(by_sequence)) > 0.95


def test_packing_keeps_repeated_pieces_and_clashing_columns(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "x")] * 9 + [(None, 0, 1, "y")] * 3,
                                   "doc_id long, start long, length long, rank string")
    packed = packing.pack(pieces.withColumn("offset", F.lit(-1)), 12).collect()
    assert len(packed) == 12 and len({(r.sequence_id, r.offset) for r in packed}) == 12
    assert {r.rank for r in packed} == {"x", "y"} and min(r.offset for r in packed) == 0
    assert packing.pack(pieces.limit(0), 12).count() == 0


def test_checksum_of_ids_is_over_little_endian_numbers(make_docs):
    row = packing.token_pieces(make_docs(["two words"])).select("ids", F.crc32("ids").alias("sum")).first()
    ids = reference_tokenizer().encode("two words", add_special_tokens=False).ids + [0]
    assert row["sum"] == zlib.crc32(np.array(ids, "<u4").tobytes())


PIECES = {"▁": -2.0, "▁a": -1.5, "a": -2.5, "b": -2.4, "ab": -3.1, "▁ab": -4.5, "ba": -2.0, "é": -3.0, "bab": -3.9}


def best_score(model: unigram.Unigram, text: str) -> float:
    """The best total over all ways to cut a text."""
    best = -np.inf
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(p in PIECES or len(p) == 1 for p in parts):
                best = max(best, sum(PIECES.get(p, model.fallback) for p in parts))
    return best


def test_encoding_finds_the_best_cut():
    pieces = {p: (i + 256, s) for i, (p, s) in enumerate(PIECES.items())}
    model = unigram.Unigram(pieces, list(range(256)))
    for text in ("abba", "a baba", "bababab", "éa ab", "xaby", "ab  ab"):
        ids = model.encode([text], {})[0]
        score = 0.0
        for i in ids:
            if i >= 256:
                score += model.scores[i]
            elif i & 0xC0 != 0x80:
                score += model.fallback
        assert score == pytest.approx(best_score(model, "▁" + text.replace(" ", "▁")))
        assert model.decode(ids) == text


def test_long_words_are_cut_alike():
    rng = np.random.default_rng(2)
    made_up = unigram.Unigram({p: (i + 256, s) for i, (p, s) in enumerate(PIECES.items())}, list(range(256)))
    public = unigram.Unigram.from_file(tokenizer_file("piece_bpe_32k.model"))
    for model, letters in ((made_up, "abé▁x"), (public, "etaoinshr▁日本語のétion")):
        for size in (1, 2, 7, 300):
            word = "".join(rng.choice(list(letters), size)).encode()
            assert model.cut_long(word).tolist() == model.cut([word])[0].tolist()
    began = time.process_time()
    text = "".join(rng.choice(list("日本語の文章はながい"), 80_000))
    ids = public.encode([text], {})[0]
    assert public.decode(ids) == text and time.process_time() - began < 10


def test_double_array_holds_exactly_the_pieces():
    pieces = {bytes(w, "utf-8"): i for i, w in enumerate(["a", "ab", "abc", "b", "zz", "é"])}
    trie = unigram.double_array(pieces)

    def look_up(word: bytes) -> int:
        node = 0
        for byte in word:
            step = trie.base[node] + byte
            if step >= len(trie.parent) or trie.parent[step] != node:
                return -1
            node = step
        return trie.piece[node]

    assert all(look_up(w) == i for w, i in pieces.items())
    assert look_up(b"z") == look_up(b"abd") == look_up(b"c") == -1


def test_decoding_gives_back_every_text(spark, make_docs):
    codec = unigram.Codec(spark)
    texts = [*ODD, "▁ marker▁x ▁"]
    coded = make_docs(texts).select("text", codec.encode(F.col("text")).alias("ids"))
    rows = coded.select("text", "ids", codec.decode(F.col("ids")).alias("again")).collect()
    assert len(rows) == len(texts) and all(r.again == (r.text or "") for r in rows)
    whole = {r.doc_id: r for r in codec.round_trip(make_docs(texts)).collect()}
    assert [whole[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    assert sorted(r.ids for r in rows) == sorted(r.ids for r in whole.values())
