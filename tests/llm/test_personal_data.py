"""Format-decided spans against the plain patterns; learned spans on secrets made up for the test."""

import random
import re
import time

from linewise.llm.personal_data import base_spans, candidate, candidate_spans, document_personal_data, personal_spans


def plain_spans(text):
    """The same four kinds by straightforward patterns."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(digits[::-1][::2]) + sum(sum(map(int, str(2 * d))) for d in digits[::-1][1::2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "_", "@", "@x.de", ".", "..", "1", "25", "256", "001", "+1 (988) 555-2485", "4539 1488 0343 6467", "4539148803436467", "-", " ", "  ", "\n", "é", "+", "٣", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + " " * 300_000, "a1" * 150_000, "-_" * 150_000):
        assert isinstance(base_spans(text), list)


def test_announced_secrets_are_learned_and_plain_words_left_alone(spark):
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n - 1)) + "7"
    # Credentials made up for the test.
    rows = [(i, f"word chapter{i + 1000} then password={digits(18)} and on", "x") for i in range(150)]
    rows += [(1000 + i, f"see section-{i + 10000} or model{i + 1000} é", "x") for i in range(300)]
    rows += [(2000, None, "x"), (2001, "", "x"), (None, "mail a@b.de", "x"), (2002, "x " * 60_000, "x"), (2002, "x " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, base string")
    found = {r.doc_id: r for r in personal_spans(docs).collect()}
    for doc_id, text, _ in rows[:150]:
        start = text.index("=") + 1
        assert [(s.start, s.end) for s in found[doc_id].learned] == [(start, start + 18)]
    assert not any(found[i].learned for i in range(1000, 1300)) and len(found[None].base) == 1
    assert personal_spans(docs.limit(0)).count() == 0


def test_announced_values_are_candidates_whatever_their_form():
    # Credentials made up for the test.
    for text, value in [("my pin: 4821.", "4821"), ("password=hunter2", "hunter2"), ("Password: correcthorse, then", "correcthorse"), ("key = ab/cD+9f/x== end", "ab/cD+9f/x=="),
                        ('{"secret": "two words"}', "two words"), ("token 'x", "x"), ("password password=hunter2", "hunter2")]:
        assert value in [text[a:b] for a, b in candidate_spans(text, base_spans(text))], text
    for text in ("account: ann@mail.de", "a key.", "keyword: none", "token"):
        assert candidate_spans(text, base_spans(text)) == [], text
    assert len(candidate_spans("key " * 100_000, [])) == 99_999


def test_short_and_plain_secrets_are_found(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    # Credentials made up for the test.
    secrets = [f"{rng.randrange(1000, 9999)}" if i % 3 == 0 else f"{letters(6)}{i % 10}" if i % 3 == 1 else letters(13) for i in range(150)]
    rows = [(i, f"see chapter{i + 1000} then {'pin' if i % 3 == 0 else 'password'}: {s} and on") for i, s in enumerate(secrets)]
    rows += [(1000 + i, f"the key to section-{i + 10000} or model{i + 1000}") for i in range(300)]
    found = {r.doc_id: r.learned for r in personal_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all([text[s.start : s.end] for s in found[i]] == [secrets[i]] for i, text in rows[:150])
    assert not any(found[i] for i in range(1000, 1300))


def test_documents_report(spark, data_root):
    rows = document_personal_data(spark, f"{data_root}/sf0.01").collect()
    texts = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    secrets = [texts[r.doc_id][int(a) : int(b)] for r in rows for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "secret"]
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    assert secrets and all(re.fullmatch(r"[A-Za-z0-9_-]{8,}", s) for s in secrets)


def test_announcing_words_within_values_take_linear_time():
    for unit in ("key=", "token:", "key=.", "key='a "):
        text = unit * (1_000_000 // len(unit))
        begin = time.perf_counter()
        for start, end in candidate_spans(text, base_spans(text)):
            candidate(text, start, end)
        assert time.perf_counter() - begin < 5, unit
