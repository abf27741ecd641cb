"""Scoring documents by cross-entropy difference.

Two word models of the same order and smoothing are counted over the corpus:
one from target documents, one from all documents as background, scaled to
the target's size. Each gives the chance of a word after the word before it,
over one vocabulary: every word of the corpus. A document's score is its loss
under the target model less that under the background model: the lower, the
more it is like the target.

The counts grow with the corpus and never lie in one place. Documents are dealt
out to blocks and the words and pairs of words, by their hashes, to shares.
Each block sends what it has counted towards the shares, and each share answers
with the counts of the whole corpus for just the words and pairs of that block.
A frequent pair is one entry for a block, however often it occurs there.

A block never writes to every share: beyond ``FAN_OUT`` blocks, counts travel in
several hops. Each hop joins those of a few neighbours and splits them into
finer shares, so that a task holds about one block's counts at any hop and the
messages grow in proportion to the text, times the few hops. Answers go back
the same way.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.llm.words import blocks, mixed, word_hashes
from linewise.sources.tables import read_table

BLOCK_TEXT = 6 << 20  # bytes of text in a block, about
LEAST_BLOCKS = 64
FAN_OUT = 256  # messages that a block or a hop sends at most
WORD_PRIOR = 0.5  # added to the count of every word
PAIR_PRIOR = 5000.0  # weight of a word's own chance beside its counts after the word before

# Marks, and characters of three or four bytes: their scripts often write no spaces, so each is a word.
_APART = re.compile(rb"[!-/:-@\[-`{-~]|[\xe0-\xef]..|[\xf0-\xf7]...", re.DOTALL)
_END = b" \0"  # the word that ends a text, and stands before its first


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (odd) and of each with the word before it (even), the place of that word, and each text's first."""
    hashes, first = word_hashes([_APART.sub(rb" \g<0> ", t) + _END if t else t for t in texts], lower=True)
    before = np.arange(len(hashes)) - 1
    filled = first[1:] > first[:-1]
    before[first[:-1][filled]] = first[1:][filled] - 1
    pairs = mixed(hashes[before] * np.uint64(0xD6E8FEB86659FD93) + hashes)
    return hashes | np.uint64(1), pairs & ~np.uint64(1), before, first


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, all first bytes before all second bytes and so on: small numbers compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1, 8).transpose(0, 2, 1).tobytes()


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(rows, 8, len(data) // 8 // rows)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _is_target(docs: pa.Table, ids: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(docs["doc_id"], value_set=ids.drop_null(), skip_nulls=True).to_numpy()


_COUNTED = pa.schema([("share", pa.int32()), ("block", pa.int32()), ("counts", pa.binary())])
_ANSWER = pa.schema([*_COUNTED, ("totals", pa.list_(pa.int64()))])


def _messages(hashes: np.ndarray, counts: np.ndarray, sender: int, share: int, shares: int, fan_out: int) -> pa.Table:
    """Sorted hashes of one of ``shares`` with their counts, cut into ``fan_out`` finer shares: steps between hashes, and the counts."""
    start = lambda k, n: (k << 63) // n * 2  # even, so that a step from it keeps words odd
    own = range(share * fan_out, (share + 1) * fan_out)
    lows = np.array([start(k, shares * fan_out) - start(share, shares) for k in own], np.uint64)
    cuts = [*np.searchsorted(hashes, lows), len(hashes)]
    parts = [_packed(np.stack([np.diff(hashes[a:b], prepend=low), *counts[:, a:b]])) for a, b, low in zip(cuts, cuts[1:], lows, strict=False)]
    return pa.table([pa.array(own, pa.int32()), pa.array([sender] * fan_out, pa.int32()), pa.array(parts, pa.binary())], schema=_COUNTED)


def _counted(fan_out: int):
    """What a block has counted: all occurrences of each hash, and those in target documents."""

    def run(docs: pa.Table, others: pa.Table) -> pa.Table:
        found, of_target = [], []
        target = _is_target(docs, others["target_id"])
        for start, texts in blocks(docs["text"].combine_chunks()) if len(docs) else ():
            words, pairs, _, first = _words(texts)
            flags = np.repeat(target[start : start + len(texts)], np.diff(first))
            found += [words, pairs]
            of_target += [words[flags], pairs[flags]]
        if not found:
            return _COUNTED.empty_table()
        hashes, n = np.unique(np.concatenate(found), return_counts=True)
        own, m = np.unique(np.concatenate(of_target), return_counts=True)
        counts = np.stack([n, np.zeros_like(n)]).astype(np.uint64)
        counts[1, np.searchsorted(hashes, own)] = m
        return _messages(hashes, counts, docs["block"][0].as_py(), 0, 1, fan_out)

    return run


def _joined(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all messages, their summed counts, and where each message's hashes are among them."""
    sent = [_unpacked(c.as_py(), 3) for c in messages["counts"]]
    steps = [np.cumsum(s[0], dtype=np.uint64) for s in sent]
    hashes, place = np.unique(np.concatenate(steps), return_inverse=True)
    sums = np.stack([np.bincount(place, np.concatenate([s[k] for s in sent]), len(hashes)) for k in (1, 2)]).astype(np.uint64)
    return hashes, sums, np.split(place, np.cumsum([len(s) for s in steps])[:-1])


def _forwarded(shares: int, fan_out: int):
    """The joined counts of neighbouring senders, sent on to finer shares."""

    def run(messages: pa.Table) -> pa.Table:
        hashes, sums, _ = _joined(messages)
        return _messages(hashes, sums, messages["block"][0].as_py() // fan_out, messages["share"][0].as_py(), shares, fan_out)

    return run


def _replies(messages: pa.Table, places: list[np.ndarray], sums: np.ndarray, totals: list[int]) -> pa.Table:
    answers = [_packed(sums[:, place]) for place in places]
    return pa.table([messages["share"], messages["block"], pa.array(answers, pa.binary()), pa.array([totals] * len(answers), pa.list_(pa.int64()))], schema=_ANSWER)


def _answered(messages: pa.Table) -> pa.Table:
    """Counts of the whole corpus for each sender's hashes; all words, those of target documents, and different words of the share."""
    hashes, sums, places = _joined(messages)
    is_word = hashes & np.uint64(1) == 1
    return _replies(messages, places, sums, [*sums[:, is_word].sum(axis=1).tolist(), int(is_word.sum())])


def _received(answers: pa.Table) -> tuple[np.ndarray, list[int]]:
    """Counts in the order of their hashes, and the totals, from the answers of all finer shares."""
    answers = answers.sort_by("share")
    return np.concatenate([_unpacked(c.as_py(), 2) for c in answers["counts"]], axis=1), np.sum(answers["totals"].to_pylist(), axis=0).tolist()


def _returned(messages: pa.Table, answers: pa.Table) -> pa.Table:
    """The answers to joined counts, handed back to those who sent them."""
    return _replies(messages, _joined(messages)[2], *_received(answers))


def _own(places: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """How often each entry's word or pair occurs in its own text."""
    _, place, n = np.unique(row * size + places, return_inverse=True, return_counts=True)
    return n[place]


def _losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of words from the counts of the word, the word before it and the pair, among ``total`` words."""
    alone = (word + WORD_PRIOR) / (total + WORD_PRIOR * vocabulary)
    return -np.log((pair + PAIR_PRIOR * alone) / (before + PAIR_PRIOR))


def _scored(docs: pa.Table, others: pa.Table) -> pa.Table:
    """Losses of a block's documents by the counts of all other documents."""
    if not len(docs):
        return _SCORED.empty_table()
    counts, (*totals, vocabulary) = _received(others.filter(pc.is_valid(others["share"])))
    counts = counts.astype(float)
    target = _is_target(docs, others["target_id"])
    parts = [(start, texts, *_words(texts)) for start, texts in blocks(docs["text"].combine_chunks())]
    _, places = np.unique(np.concatenate([h for part in parts for h in part[2:4]]), return_inverse=True)  # in the order of the answers
    places = iter(np.split(places, np.cumsum([len(h) for part in parts for h in part[2:4]])[:-1]))
    sizes, losses = [], []
    for start, texts, _, _, before, first in parts:
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        at_word, at_pair = next(places), next(places)
        own_word, own_pair = _own(at_word, row, counts.shape[1]), _own(at_pair, row, counts.shape[1])
        without = [np.ones(len(texts)), target[start : start + len(texts)].astype(float)]
        total = [t - w * np.diff(first) for t, w in zip(totals, without, strict=True)]
        scale = [(total[1] / np.maximum(total[0], 1))[row], 1.0]
        sizes += map(len, texts)
        both = []
        for k in (0, 1):
            word, pair = ((counts[k, at] - own * without[k][row]) * scale[k] for at, own in ((at_word, own_word), (at_pair, own_pair)))
            both.append(np.bincount(row, _losses(word, word[before], pair, total[1][row], vocabulary), len(texts)))
        losses.append(both)
    background, of_target = np.concatenate(losses, axis=1) / np.maximum(sizes, 1)
    none = np.array(sizes) == 0
    return pa.table([docs["doc_id"], pa.array(sizes, pa.int64()), pa.array(of_target, mask=none), pa.array(background, mask=none)], schema=_SCORED)


_SCORED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64())])


def _corpus_counts(counted: DataFrame, hops: int, fan_out: int) -> DataFrame:
    """Answers to the messages of all blocks. A message is known by its share and sender, who stands in ``block``."""
    joining, sending = (F.expr(f"CAST({c} DIV {fan_out} AS INT)") for c in ("block", "share"))
    passed = []
    for hop in range(1, hops):
        passed.append(staged(counted, "counts", rows_at_once=fan_out))  # about a block's counts
        counted = passed[-1].groupBy("share", joining).applyInArrow(_forwarded(fan_out**hop, fan_out), "share int, block int, counts binary")
    answer = "share int, block int, counts binary, totals array<bigint>"
    answers = counted.groupBy("share").applyInArrow(_answered, answer)
    for messages in reversed(passed):
        answers = messages.groupBy("share", joining).cogroup(answers.groupBy(sending, "block")).applyInArrow(_returned, answer)
    return answers


def cross_entropy_difference(docs: DataFrame, target: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """How much better a model of the target documents predicts each document than one of the whole corpus.

    Reads ``doc_id`` and ``text`` of ``docs`` and the ``doc_id`` of ``target``;
    other columns are ignored. Tokens are the UTF-8 bytes of a text, and losses
    are means over them, so that texts with short and long words compare. A
    document's own words are left out of the counts that score it: being a
    target document doesn't lower its score. A null or empty text has no tokens
    and null losses; repeated rows count as often as they occur; a null id is
    never a target. Without target text all scores are 0. ``fan_out`` (at least
    2) bounds the messages of a task and changes no result.

    Returns doc_id, n_tokens, target_loss, background_loss, score.
    """
    with_package(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = max(LEAST_BLOCKS, size // BLOCK_TEXT + 1)
    hops = next(h for h in range(1, 64) if fan_out**h >= least)
    fan_out = next(n for n in range(1, fan_out + 1) if n**hops >= least)
    count = fan_out**hops
    block_of = lambda *key: F.pmod(F.xxhash64(*key), F.lit(count)).cast("int").alias("block")
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(F.when(doc_id.isNull(), block_of("text")).otherwise(block_of(doc_id)).alias("block"), doc_id.alias("doc_id"), "text").groupBy("block")
    wanted = target.where("doc_id IS NOT NULL").select(block_of(doc_id), doc_id.alias("target_id")).distinct()
    counted = texts.cogroup(wanted.groupBy("block")).applyInArrow(_counted(fan_out), "share int, block int, counts binary")
    others = _corpus_counts(counted, hops, fan_out).unionByName(wanted, allowMissingColumns=True)
    scored = texts.cogroup(others.groupBy("block")).applyInArrow(_scored, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored against the documents labelled good and not toxic."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_table(spark, tables_dir, "documents", "doc_id", "text"), good)
