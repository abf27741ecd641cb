"""Held-out accuracy of the quality classifier; exact round trip of packed sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linewise.llm import quality
from linewise.llm.packing import SEQUENCE_TOKENS, hilbert_keys, pack_documents
from linewise.llm.quality import of_good_quality, score_quality, train_quality
from linewise.llm.tokens import encoder

SCHEMA = "doc_id bigint, text string, score string"  # `score` clashes with a result column


def test_classifier_is_right_on_documents_it_never_saw(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = score_quality(docs, train_quality(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    for quality in (0, 1):
        own = [r.predicted == quality for r in scored if r.quality == quality]
        assert len(own) > 100 and np.mean(own) > 0.97


def test_scores_of_odd_rows_depend_on_the_text_alone(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (None, "x " * 90_000, "a"), (4, "x " * 90_000, "a"), (4, "x " * 90_000, "a")], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(docs, train_quality(docs, none)).collect()} == {0.5}
    labels = spark.createDataFrame([(2, 0), (4, 1), (4, 1), (9, 1), (None, 0), (1, None)], "doc_id bigint, quality int")
    scores = defaultdict(set)
    for r in score_quality(docs, train_quality(docs, labels)).collect():
        scores[r.doc_id].add(r.score)
    assert scores[1] == scores[2] and scores[None] == scores[4] and len(scores[4]) == 1
    assert of_good_quality(docs, none).count() == 5 and of_good_quality(docs.limit(0), labels).count() == 0


def test_training_reads_whole_texts(spark, monkeypatch):
    texts = {i: f"start{i} " + "word " * 5000 + f"end{i}" for i in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    seen = []
    monkeypatch.setattr(quality, "fit", lambda found, marks: seen.extend(found))
    train_quality(docs, spark.createDataFrame([(i, i % 2) for i in texts], "doc_id bigint, quality int"))
    assert seen and {t.decode() for t in seen} <= set(texts.values())


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def reference():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_ids_equal_those_of_the_tokenizers_library(reference):
    texts = ["", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n b", "a\n \nb", "a\t  b ", "it's  we'll", "é  ü  x", "a\x1c b\x85 c", "<|endoftext|> x", "x" * 3000,
             "a" + "\n" * 1_000_000 + " b  c", "x " + " " * 1_500_000]
    for text in texts:
        assert np.frombuffer(encoder(os.environ["TOKENIZER_DIR"]).encode(text), "<i4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text[:40])


def test_sequences_give_back_every_document(spark, data_root, reference):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "long  words " * 9000)], docs.schema))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs).collect():
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in docs.collect():
        own = sorted(pieces.pop(doc_id), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not pieces
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [at for at, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert size <= SEQUENCE_TOKENS and size & (size - 1) == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_the_quality_filter_judges_rows_by_their_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "good", "a"), (2, "bad", None), (2, "good", "b"), (None, "bad", "c"), (None, None, "d")], SCHEMA)
    monkeypatch.setattr(quality, "train_quality", lambda docs, labels: np.float64(1))
    monkeypatch.setattr(quality, "probabilities", lambda net, texts: np.array([float(t != b"bad") for t in texts]))
    kept = quality.of_good_quality(docs, docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "good", "a"), (2, "good", "b"), (None, None, "d")]


def test_long_texts_are_gone_through_in_slices(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 256, n, np.uint8).tobytes() for n in (0, 1, 124, 125, 3000, 50_000)]
    net = quality.fit(texts, np.array([0, 1, 0, 1, 0, 1]), epochs=1)
    whole = quality.probabilities(net, texts)
    monkeypatch.setattr(quality, "SLICE_STRIDES", 3)
    assert np.allclose(quality.probabilities(net, texts), whole, atol=1e-6)
    # A plain forward pass: every filter at every place, the strongest of each two strides, their mean.
    for text, found in zip(texts, whole, strict=True):
        strides = (len(text) + quality.WIDTH + quality.STRIDE - 1) // quality.STRIDE
        data = text.ljust(strides * quality.STRIDE, b"\0")
        at = [net.filters[np.arange(4), list(data[i : i + 4])].sum(axis=0) for i in range(len(data) - 3)]
        peaks = [np.maximum(np.max(at[i * 128 : (i + 1) * 128], axis=0) + net.bias, 0) for i in range(strides)]
        pooled = np.mean([np.maximum(p, peaks[min(i + 1, strides - 1)]) for i, p in enumerate(peaks)], axis=0)
        assert abs(1 / (1 + np.exp(-(pooled @ net.output + net.offset[0]))) - found) < 1e-4
