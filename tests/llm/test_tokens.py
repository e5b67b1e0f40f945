"""Token counts and packing against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm.packing import best_fit, pack_documents
from tessera.llm.token_counts import MARK, UnigramCounter, count_tokens, read_pieces

TEXTS = [None, "", " \n\t", "Hello, World! it's don't", "naïve   café x 🙂🙂 漢字かな", "a" * 3000, "<|endoftext|> x", "▁▁a▁ b", "é ́a ΑΣ Σ"]


def _texts(data_root, n):
    import pyarrow.parquet as pq

    return TEXTS + pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()[:n]


def _unigram(pieces):
    from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Replace(Regex(f"[ \\t-\\r{MARK}]+"), " "), normalizers.Replace(Regex("^ | $"), "")])
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=MARK, prepend_scheme="always")
    return tokenizer


def test_counts_equal_the_tokenizer(spark, data_root):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = read_pieces(model)
    tokenizer, texts = _unigram(pieces), _texts(data_root, 60)
    got = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}

    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i] == len(ids) or (0 in ids and got[i] > len(ids)), text


def test_unknown_characters_count_as_their_bytes():
    assert UnigramCounter([(MARK, -1.0), ("a", -1.0)]).count("a漢é") == 1 + 1 + 3 + 2


def test_ties_go_to_the_longer_last_piece():
    pieces = [(MARK, -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0), ("abc", -3.0), (MARK + "a", -2.0)]
    counter, tokenizer = UnigramCounter(pieces), _unigram(pieces)
    rng = random.Random(2)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))
        assert counter.count(word) == len(tokenizer.encode(word, add_special_tokens=False).ids), word


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}, {"max_attention": 40_000}])
def test_packing_is_an_exact_round_trip(spark, data_root, limits):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), [*_texts(data_root, 150), "marks: <|startoftext|> and a<|endoftext|>b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = pack_documents(docs, path, max_tokens=512, **limits).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    for i, own in ids.items():
        parts = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in parts] == [(k, 512 * k) for k in range(-(-len(own) // 512))]
        assert sum(r.length for r in parts) == len(own)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512 and len(parts) <= limits.get("max_documents", 512)
        assert len(parts) == 1 or sum(r.length**2 for r in parts) <= limits.get("max_attention", 512**2)
    if not limits:
        assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 512 + 1


def test_best_fit_fills_the_tightest_bin():
    assert best_fit(np.array([7, 6, 4, 3]), (10, 10, 100), (1, 0, 0)).tolist() == [0, 1, 1, 0]


def test_packing_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect() == []
