"""Behaviour of chatters on small rows made up for the tests, and boards recounted in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from linewise.plans import behaviour, chat, leaderboards, lookups

NOON = dt.datetime(2026, 3, 1, 12)
MINUTE = dt.timedelta(minutes=1)


def at(minutes: float) -> dt.datetime:
    return NOON + minutes * MINUTE


def test_bursts_stand_out_from_an_authors_own_past(spark):
    posts = [("ann", m) for m in (0, 10, 20)] + [("ann", 30.5)] * 12  # usually one message, then twelve
    posts += [("bob", 30)] * 12  # no past to compare with
    posts += [("cem", m) for m in (0, 10)] + [("cem", 20)] * 9  # too few for a burst
    posts += [("dee", 0)] * 4 + [("dee", 10)] * 12  # only three times as many as usual
    messages = spark.createDataFrame([(i, at(m), a) for i, (a, m) in enumerate(posts)] + [(99, None, "ann")], "line_id bigint, ts timestamp, author string")
    found = behaviour.bursts_of(messages).select("window_end", "author", "n", "usual").orderBy("window_end").collect()
    assert [tuple(r) for r in found] == [(at(m), "ann", 12, 1.0) for m in range(31, 36)]


def test_moves_between_channels_also_across_hours(spark):
    rows = [(1, at(0), "ann", "x"), (2, at(5), "ann", "y"), (3, at(6), "ann", "y"), (4, at(130), "ann", "x"), (5, None, "ann", "z"),
            (6, at(1), "bob", "x"), (8, at(1), "bob", "x"), (7, at(1), "bob", "y")]  # at one moment, the smaller id comes first
    found = behaviour.moves_of(spark.createDataFrame(rows, "line_id bigint, ts timestamp, author string, channel string")).collect()
    assert sorted(map(tuple, found)) == [(at(1), "bob", "x", "y"), (at(1), "bob", "y", "x"), (at(5), "ann", "x", "y"), (at(130), "ann", "y", "x")]


def test_copied_messages_have_an_origin_and_a_peak(spark):
    text = "one two three four five"
    rows = [(1, at(0), "ann", "x", text), (2, at(0.5), "ann", "x", f" {text} "), (3, at(2), "bob", "y", text.replace(" ", "\t ")), (4, at(20), "cem", "x", text),
            *((10 + i, at(i), a, "x", "one two three four") for i, a in enumerate(("ann", "bob", "cem"))),  # too short
            *((20 + i, at(i), a, "x", "six seven eight nine ten") for i, a in enumerate(("ann", "bob", "ann")))]  # two authors only
    found = behaviour.copied_of(spark.createDataFrame(rows, "line_id bigint, ts timestamp, author string, channel string, body string")).collect()
    assert [tuple(r) for r in found] == [(text, 4, 3, 2, at(0), "ann", "x", at(3), 3)]


def test_talk_counts_in_the_five_minutes_before_a_listing(spark):
    listed = spark.createDataFrame([(1, at(10.5), 0, "x", 500), (1, at(10.5), 1, "y", 0), (2, at(60), 0, "x", 100)],
                                   "doc_id bigint, fetched_at timestamp, idx int, name string, viewers bigint")
    said = [("x", "ann", 5.5), ("x", "ann", 10.4), ("x", "bob", 7), ("x", "cem", 5.4), ("x", "cem", 10.5), ("z", "ann", 9)]
    messages = spark.createDataFrame([(c, a, at(m)) for c, a, m in said], "channel string, author string, ts timestamp")
    found = behaviour.engagement_of(listed, messages).drop("fetched_at").orderBy("doc_id", "idx").collect()
    assert [tuple(r) for r in found] == [(1, 0, "x", 500, 3, 2, 6.0), (1, 1, "y", 0, 0, 0, None), (2, 0, "x", 100, 0, 0, 0.0)]


def test_shared_audiences_recounted(spark, data_root):
    folder = f"{data_root}/sf0.001"
    followed = {r.channel for r in lookups.followed_channels(spark, folder).collect()}
    audience = defaultdict(set)
    for m in chat.parse_messages(spark, folder).collect():
        if m.channel in followed:
            audience[m.channel].add(m.author)
    wanted = {(a, b): (len(audience[a] & audience[b]), len(audience[a] & audience[b]) / len(audience[a] | audience[b])) for a, b in combinations(sorted(audience), 2)}
    assert {(r.c1, r.c2): (r.shared, r.jaccard) for r in chat.channel_audience_overlap(spark, folder).collect()} == wanted


def test_entries_and_exits_follow_from_the_boards(spark, data_root):
    folder = f"{data_root}/sf0.001"
    boards = defaultdict(dict)
    for r in leaderboards.top_emoticons(spark, folder).collect():
        boards[r.window_end][r.token] = r.rnk
    wanted = set()
    for end, now in boards.items():
        before = boards.get(end - MINUTE, {})
        wanted |= {(end, t, "entered", now[t]) for t in now.keys() - before.keys()} | {(end, t, "left", before[t]) for t in before.keys() - now.keys()}
    assert {tuple(r) for r in leaderboards.top_emoticons_entries(spark, folder).collect()} == wanted


def test_authors_of_exactly_matched_channels_recounted(spark, data_root):
    folder = f"{data_root}/sf0.001"
    followed = {r.channel for r in lookups.followed_channels(spark, folder).collect()}
    counts = defaultdict(Counter)
    for m in chat.parse_messages(spark, folder).collect():
        if m.ts and m.channel in followed:
            for k in range(1, 6):
                counts[m.ts.replace(second=0, microsecond=0) + k * MINUTE, m.channel][m.author] += 1
    scores, wanted = Counter(), set()
    for (end, channel), authors in sorted(counts.items()):
        for author, n in authors.items():
            scores[channel, author] += n
        best = sorted(authors, key=lambda a: (-scores[channel, a], a))[:10]
        wanted |= {(end, channel, i, a, authors[a], scores[channel, a]) for i, a in enumerate(best, 1)}
    found = leaderboards.top_authors_exact_match(spark, folder).select("window_end", "channel", "rnk", "author", "n", "score").collect()
    assert {tuple(r) for r in found} == wanted
