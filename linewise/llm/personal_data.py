"""Finding personal data with weak supervision.

Addresses, network addresses, card and phone numbers have formats that decide
by themselves; they are always reported. Account secrets and identifiers have
none: any long word with digits may be one, and whatever follows a word like
"password". Several weak labelers vote on each such candidate by its shape (regex), by the word before it (gazetteer) and by the
marks around it (context). Expectation-maximisation over the vote patterns of
the whole corpus estimates how reliable each labeler is, and a classifier of
the span's own features, trained on the resulting probabilities, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
LEARNED_KIND = "secret"

# Words that announce a secret or an identifier.
ANNOUNCING = {"account", "apikey", "api_key", "bearer", "iban", "key", "passport", "passwd", "password", "pin", "pwd", "secret", "ssn", "token"}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+")
_BEFORE = re.compile(r"([A-Za-z_]+)[\s\"'=:]*\Z")
# The value after an announcing word: what is in quotes, or all up to the next space or quote. Where
# that is, is looked up once for all words before it: each could announce a value that ends there.
_VALUE = re.compile(
    rf"(?<![A-Za-z_])(?i:{'|'.join(sorted(ANNOUNCING))})(?=[\s\"'=:])[\"']?\s*+(?:[=:]++>?\s*+)?"
    r"(?:\"([^\"\n]++)\"|'([^'\n]++)'|[\"']?(?=[^\s\"'])())")
_UNQUOTED = re.compile(r"[^\s\"']++")
_NOT_DIGIT = re.compile(r"[^0-9]+")

LABELERS = 5
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_ROW = f"doc_id bigint, base {_SPANS}, candidates array<struct<start:int,end:int,votes:int,features:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans whose format decides, by start."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def candidate_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Announced values, and words with digits outside them, by start; none overlaps a span of ``base``."""
    values, at, run_end, value_end, taken = [], 0, 0, 0, iter([*base, (len(text) + 1, 0, len(text) + 1)])
    block = next(taken)
    while m := _VALUE.search(text, at):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            if start >= run_end:
                run_end = value_end = _UNQUOTED.match(text, start).end()
                while value_end > start and text[value_end - 1] in ".,;:)]}>":
                    value_end -= 1
            end = max(start, value_end)
        at = max(start, m.start() + 1)  # a value may itself announce the next
        while block[2] <= start:
            block = next(taken)
        if values and m.start() == values[-1][0] and end <= values[-1][1]:
            values.pop()  # it was only the next announcing word and its value
        if start < end <= block[0] and (not values or values[-1][1] <= start):
            values.append((start, end))
    found, taken = list(values), iter(sorted([*((a, b) for a, _, b in base), *values, (len(text) + 1, len(text) + 1)]))
    block = next(taken)
    for m in _CANDIDATE.finditer(text):
        while block[1] <= m.start():
            block = next(taken)
        if m.end() <= block[0]:
            found.append(m.span())
    return sorted(found)


def candidate(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes (two bits for each labeler: 0 abstains, 1 against, 2 for) and features (a number below 256) of a span."""
    word, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    digits = sum(c in "0123456789" for c in word)
    mixture = 0 < digits < len(word)
    announced = _BEFORE.search(before)
    assigned = before.rstrip(" \"'")[-1:] in ("=", ":")
    prose = word.isalpha() and not assigned  # as in "the key to": the word before says nothing
    votes = (
        2 if mixture and len(word) >= 16 else 1 if len(word) < 10 else 0,  # shape: long mixtures are rarely words
        2 if re.fullmatch(r"[0-9a-f]{12,}|[A-Z]{2}[0-9]{2}[0-9A-Z]{10,}", word) else 0,  # shape: hexadecimal or IBAN
        0 if prose else 2 if announced and announced[1].lower() in ANNOUNCING else 1,  # gazetteer
        2 if assigned else 1,  # context: assignment
        2 if before[-1:] in ("\"", "'") and after in ("\"", "'") else 0,  # context: quoted
    )
    features = min(len(word) // 6, 7) << 5 | min(4 * digits // len(word), 3) << 3 | (assigned or before[-1:] in ("\"", "'")) << 2 | bool(announced and announced[1].lower() in ANNOUNCING) << 1 | mixture
    return sum(v << 2 * k for k, v in enumerate(votes)), int(features)


def _spotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([
        ("base", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("candidates", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("features", pa.int32())])))])
    for batch in batches:
        base, weak = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = base_spans(text)
            own = []
            for start, end in candidate_spans(text, spans):
                votes, features = candidate(text, start, end)
                own.append({"start": start, "end": end, "votes": votes, "features": features})
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            weak.append(own)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kinds.field(0).type), pa.array(weak, kinds.field(1).type)], ["doc_id", "base", "candidates"])


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate with each vote pattern is personal, by expectation-maximisation.

    ``votes`` is (patterns, labelers) of 0, 1 and 2. Each labeler has its own
    chances of each vote for personal and other candidates; the share of
    positive votes is the first guess.
    """
    chosen = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    truth = np.clip((votes == 2).sum(axis=1) / np.maximum((votes > 0).sum(axis=1), 1), 0.02, 0.98)
    for _ in range(rounds):
        logs = []
        for share in (truth, 1 - truth):
            weight = share * counts
            chances = (np.einsum("p,plv->lv", weight, chosen) + 0.5) / (weight.sum() + 1.5)
            logs.append(np.einsum("plv,lv->p", chosen, np.log(chances)) + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return truth


def _described(features: np.ndarray) -> np.ndarray:
    """Features as 0/1 columns: length and digit share in steps, then three marks."""
    return np.concatenate([
        features[:, None] >> 5 == np.arange(8), (features[:, None] >> 3 & 3) == np.arange(4), (features[:, None] >> np.arange(3) & 1) == 1,
    ], axis=1).astype(float)


def span_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability for each of the 256 feature values, by logistic regression on the estimated labels."""
    x, weights, weight = _described(features), np.zeros(15), counts / max(counts.sum(), 1)
    for _ in range(100):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (p - truth)) + 1e-4 * weights
        weights -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(15), slope)
    return 1 / (1 + np.exp(-np.clip(_described(np.arange(256)) @ weights, -30, 30)))


def _written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in [*BASE_KINDS, LEARNED_KIND]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each document.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no spans; repeated rows get equal results. Positions are
    characters from 0, ends exclusive. Learned spans never overlap those whose
    format decides.

    Returns doc_id, base and learned: arrays of (start, kind, end), kind being
    an index into the base kinds followed by the learned one.
    """
    with_package(docs)
    rows = staged(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_spotted, _ROW), "spotted")
    patterns = rows.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count().toPandas()  # 3**5 * 256 rows at most
    chance = np.zeros(256)
    if len(patterns):
        votes = patterns.votes.to_numpy()[:, None] >> 2 * np.arange(LABELERS) & 3
        counts = patterns["count"].to_numpy(float)
        chance = span_classifier(patterns.features.to_numpy(), reliabilities(votes, counts), counts)
    accepted = F.array(*[F.lit(bool(p >= 0.5)) for p in chance])
    learned = F.transform(
        F.filter("candidates", lambda c: F.get(accepted, c["features"])),
        lambda c: F.struct(c["start"].alias("start"), F.lit(len(BASE_KINDS)).alias("kind"), c["end"].alias("end")))
    return rows.select("doc_id", "base", learned.alias("learned"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_spans(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "learned"))).alias("spans"))
