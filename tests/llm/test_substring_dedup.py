"""Repeated passages against a comparison of all windows, on texts made up for the tests."""

import hashlib
import random

from linewise.llm.substring_dedup import PASSAGE_WORDS, repeated_passages

SCHEMA = "doc_id bigint, text string, place int, seed string"  # the last two clash with names used inside


def test_removed_words_equal_those_of_all_window_comparisons(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "x\x1cy", "Z", "z"]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 35, 60, 150)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(rng.choice([0, 1, 3, 6])):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage)) if rng.random() < 0.5 else 0
            words += passage[cut:] + rng.choices(vocabulary, k=rng.choice([0, 1, 30]))
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(words), 1, "x"))
    docs += [(200, None, 1, "x"), (201, "  ", 1, "x"), (202, "a " * 20_000, 1, "x"), (None, docs[5][1], 1, "x"), (3, docs[3][1], 1, "x")]

    seen, expected = set(), []
    for doc_id, text in sorted({d[:2] for d in docs}, key=lambda d: (d[0] is not None, d[0])):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for i in range(len(words) - PASSAGE_WORDS + 1):
            window = tuple(words[i : i + PASSAGE_WORDS])
            if window in seen:
                covered[i : i + PASSAGE_WORDS] = [True] * PASSAGE_WORDS
            seen.add(window)
        kept = b" ".join(w for w, c in zip(words, covered, strict=True) if not c)
        expected += [(doc_id, len(words), sum(covered), hashlib.sha256(kept).hexdigest())] * (1 + (doc_id == 3))
    found = repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(expected, key=str)
    assert all(sum(x.end - x.start for x in r.repeats) == r.n_removed for r in found)


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
