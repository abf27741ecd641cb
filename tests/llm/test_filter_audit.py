"""The filter audit against a plain simulation of every order, and its DuckDB statement."""

import random
import re
from itertools import permutations

from linewise.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, audit_filters, document_filter_audit
from oracle import assert_same


def made_up_documents():
    rng = random.Random(3)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(rng.choice([60, 900]))}" for _ in range(rng.choice([5, 99, 100, 180]))]
        if rng.random() < 0.3:
            words = [w.upper() * 2 for w in words]
        if rng.random() < 0.3:
            words.append(rng.choice("#$%&*|"))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words), rng.choice(["en", "fr", None])))
    rows += [(200 + i, rows[i % 7][1], "en") for i in range(60)]
    return [*rows, (300, None, "en"), (301, "", "fr"), (302, "\x0b   ÀÉ\U0001f600", "de"), (302, "other", "de"), (5, rows[5][1], rows[5][2]), (None, rows[0][1], "en")]


def failed(docs):
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(t == text and i is not None and i < doc_id for i, t, _ in ((i, t or "", x) for i, t, x in docs))
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), copy]
        yield doc_id, lang or "", {x for x, t in zip("ABCDE", tests, strict=True) if t}


def simulated(docs, good, toxic):
    docs, found, removed_by = list(failed(docs)), {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in docs}:
            left = own = [d for d in docs if d[1] == part]
            for step, x in enumerate(order, 1):
                removed = [d for d in left if x in d[2]]
                redundant = sum(x in d[2] for d in own) - len(removed)
                left = [d for d in left if x not in d[2]]
                found[part, order, step] = [len(left), len(removed), redundant, sum(d[2] == {x} for d in own), sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed)]
                removed_by[part, x] = removed_by.get((part, x), 0) + len(removed)
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_audit_equals_a_simulation_of_every_order(spark):
    docs = made_up_documents()
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0), "x") for i in range(250)] + [(1, 1, None, "x"), (None, 1, 1, "x")]
    good = {i for i, q, _, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t, _ in labels if t == 1 and i is not None}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, lang string, n int, hash string")
    found = audit_filters(frame, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, part string"))
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found.collect()} == simulated(docs, good, toxic)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_audit_of_documents_equals_its_statement(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert_same(document_filter_audit(spark, folder), folder, DOCUMENT_FILTER_AUDIT_SQL)
