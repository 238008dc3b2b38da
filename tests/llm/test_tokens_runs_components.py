"""Token ids, periodic runs and whitened embeddings against plain reference versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from carteira.llm import byte_pairs, repetition, whitening

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, ids int, runs string"
ODD = [None, "", " \n ", "one", "one", "don't 12ab  !!\n\n\n x", "ÉTÉ é　中中 \x1c\x85 x", "x" * 50_000, "<|endoftext|> end", "a\0b", " " * 5_000 + "y", "thmbth " * 9]


def docs_of(spark, texts):
    return spark.createDataFrame([(at, text, 1, "x") for at, text in enumerate(texts)], DOCS)


def test_token_ids_match_the_public_encoder(spark):
    chance = random.Random(11)
    texts = ODD + ["".join(chance.choice("abcdeth  '1\n.é") for _ in range(chance.randint(1, 90))) for _ in range(500)]
    public = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs_of(spark, texts), RANKS), RANKS).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(row["decoded"]).decode() == (text or "")
    assert byte_pairs.encode_texts(docs_of(spark, []), RANKS).count() == 0


def test_both_ways_of_merging_agree():
    ranks = byte_pairs.read_ranks(RANKS)
    chance = random.Random(5)
    pieces = list({bytes(chance.choice(b"aabcdeth \xc3\xa9") for _ in range(chance.randint(1, 32))) for _ in range(3_000)})
    rows = byte_pairs.shared_encoder(RANKS).merge_rows(pieces)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in rows] == [byte_pairs.merge_pairs(piece, ranks) for piece in pieces]


def runs_by_definition(words, shortest):
    """Every stretch with a period, by trying all periods."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        equal = [words[at] == words[at + period] for at in range(len(words) - period)]
        start = 0
        while start < len(equal):
            end = start
            while end < len(equal) and equal[end]:
                end += 1
            length = end - start + period
            smaller = any(all(words[at] == words[at + other] for at in range(start, start + length - other)) for other in range(1, period))
            if end > start and length >= max(shortest, 2 * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [3, 12])
def test_runs_match_their_definition(shortest):
    chance = random.Random(shortest)
    texts = []
    for _ in range(1_500):
        words = [chance.choice([b"a", b"b", b"c"][: chance.choice([1, 2, 3])]) for _ in range(chance.randint(0, 50))]
        if len(words) > 8:
            period, start = chance.randint(1, 8), chance.randrange(len(words))
            for at in range(start + period, len(words)):
                words[at] = words[at - period]
        texts.append(words)
    assert repetition.find_runs(texts, shortest) == [runs_by_definition(words, shortest) for words in texts]


def test_repeats_are_dropped_but_for_the_first(spark):
    texts = [*ODD, "say " + "la li lu " * 5 + "stop", "go " * 40_000]
    found = {row["doc_id"]: row for row in repetition.collapse_runs(docs_of(spark, texts)).collect()}
    assert [found[at]["collapsed"] for at in range(5)] == ["", "", "", "one", "one"]
    song, go = found[len(ODD)], found[len(ODD) + 1]
    assert (song["collapsed"], [tuple(run) for run in song["runs"]]) == ("say la li lu stop", [(1, 15, 3)])
    assert (go["collapsed"], [tuple(run) for run in go["runs"]]) == ("go", [(0, 40_000, 1)])
    assert repetition.collapse_runs(docs_of(spark, [])).count() == 0


def vectors_of(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")


def test_whitened_vectors_match_a_plain_decomposition(spark):
    chance = np.random.default_rng(13)
    values = chance.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.25]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = whitening.whiten_embeddings(vectors_of(spark, [*values.tolist(), *odd]), most=4).collect()
    whole = np.floor(values * 64)
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    got = np.zeros((300, 4))
    for row in rows:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == 300 and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(variances[-row["component"]] / variances.sum(), rel=1e-9)
        assert row["deviation"] == int(((300 * whole[row["vec_id"]] - whole.sum(axis=0)) ** 2).sum())
    assert len(rows) == 1_200
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9


def test_equal_and_missing_variances(spark):
    square = [[x, y, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    rows = whitening.whiten_embeddings(vectors_of(spark, square * 2)).collect()
    assert len(rows) == 16 and {row["explained"] for row in rows} == {0.5} and rows[0]["identity_error"] < 1e-9
    assert whitening.whiten_embeddings(vectors_of(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten_embeddings(vectors_of(spark, [])).count() == 0


def test_roots_of_a_known_polynomial():
    # (x - 2)^2 (x - 7) x
    assert whitening.real_roots([0, -28, 32, -11, 1], 4, bits=3) == [(56, 1), (16, 2), (0, 1)]
