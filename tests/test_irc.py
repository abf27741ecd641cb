"""Line parsing, tokens, channel matching and author rules on small made-up chat lines."""

from pyspark.sql import functions as F

from linewise.functions import irc
from linewise.operators import chat as C

# Made-up chat lines for the tests (not real users or channels).
LINES = [
    (1, ":ann!ann@chat.example PRIVMSG #news :wave wave wave"),
    (2, ":bo!bo@chat.example PRIVMSG #news2 :D is my grade"),
    (3, ":cy!cy@chat.example PRIVMSG #games :try PRIVMSG #news :) Wave"),
    (4, ":ann!ann@chat.example PRIVMSG #news :привет :)"),
    (5, ":ann!ann@chat.example PRIVMSG #news :привет :)"),
    (6, ":di!di@chat.example JOIN #news"),
    (7, "PING :chat.example"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "line_id long, line string").withColumn("ts", F.lit(None).cast("timestamp"))


def _vocab(spark, *tokens):
    return spark.createDataFrame([(t,) for t in tokens], "token string")


def _counts(df):
    return {r["token"]: r["n"] for r in df.groupBy("token").agg(F.count("*").alias("n")).collect()}


def test_line_scope_counts(spark):
    toks = C.vocabulary_tokens(_lines(spark), _vocab(spark, "wave", ":)", ":D"))
    assert _counts(toks) == {"wave": 2, ":)": 3, ":D": 1}


def test_body_scope_counts(spark):
    msgs = C.parse_messages(_lines(spark), ("line_id", "ts"))
    toks = C.vocabulary_tokens(msgs, _vocab(spark, "wave", ":)", ":D"), "body", ("line_id", "ts"))
    assert _counts(toks) == {"wave": 3, ":)": 3}


def test_duplicate_vocabulary_entries_do_not_multiply(spark):
    toks = C.vocabulary_tokens(_lines(spark), _vocab(spark, "wave", "wave", "wave"))
    assert _counts(toks) == {"wave": 2}


def test_pattern_like_entries_match_literally(spark):
    rows = [(1, "a :-} b"), (2, "a \\:-?\\} b"), (3, "kekhype KekHype")]
    toks = C.vocabulary_tokens(_lines(spark, rows), _vocab(spark, "\\:-?\\}", "kekhype"))
    assert sorted((r.line_id, r.token) for r in toks.collect()) == [(2, "\\:-?\\}"), (3, "kekhype")]


def test_channel_match_contains_and_exact(spark):
    chans = spark.createDataFrame([("news",)], "channel string")
    authored, malformed = C.loose_authors(_lines(spark), chans)
    got = {}
    for r in authored.collect():
        got[r.author] = got.get(r.author, 0) + 1
    assert got == {"ann": 3, "bo": 1, "cy": 1}
    assert malformed.count() == 0
    exact = C.match_channels(_lines(spark), chans, ("line_id", "line"), "exact")
    assert sorted(r.line_id for r in exact.collect()) == [1, 4, 5]


def test_lenient_author_rule(spark):
    rows = [(1, ":ann!x PRIVMSG"), (2, "PING :chat.example"), (3, "no colon!here"), (4, "a!b:c"), (5, ""),
            (6, "::!x"), (7, ":!x")]
    out = {r.line_id: (r.a, r.ok) for r in _lines(spark, rows).select(
        "line_id", irc.loose_author("line").alias("a"), irc.loose_author_ok("line").alias("ok")).collect()}
    assert out == {1: ("ann", True), 2: (None, False), 3: ("no colon", True), 4: (None, False), 5: (None, False),
                   6: (":", True), 7: ("", True)}


def test_message_parse_keeps_body_whole(spark):
    rows = [(1, ":a!b@c PRIVMSG #ch :hi  there \r"), (2, "@tag=1 :a!b@c PRIVMSG #ch :x"), (3, ":a!b@c PRIVMSG #ch x"),
            (4, ":a b!c PRIVMSG #ch :x"), (5, ":a!b@c PRIVMSG #ch :")]
    msgs = {r.line_id: (r.author, r.channel, r.body) for r in C.parse_messages(_lines(spark, rows)).collect()}
    assert msgs == {1: ("a", "ch", "hi  there \r"), 5: ("a", "ch", "")}


def test_protocol_command(spark):
    rows = [(1, "PING :tmi.example"), (2, ":tmi.example 353 me = #c :a b"), (3, "@badge=1;x=y :u!u@u USERNOTICE #c :hi"),
            (4, ":abc PRIVMSG #c :no bang"), (5, "PRIVMSG #c :no prefix"), (6, ""), (7, ":onlyprefix"), (8, "@tags")]
    got = {r.line_id: r.cmd for r in _lines(spark, rows).select("line_id", irc.protocol_command("line").alias("cmd")).collect()}
    assert got == {1: "PING", 2: "353", 3: "USERNOTICE", 4: "PRIVMSG", 5: "PRIVMSG", 6: "", 7: "", 8: ""}


def test_tokens_drop_empty_pieces_and_keep_other_whitespace(spark):
    rows = [(1, "  a  b\tc  d "), (2, "   "), (3, "")]
    toks = C.explode_tokens(_lines(spark, rows), "line", ("line_id",))
    assert [(r.line_id, r.idx, r.token) for r in toks.orderBy("line_id", "idx").collect()] == [
        (1, 0, "a"), (1, 1, "b\tc"), (1, 2, " d")]
