"""JSON lookup documents: every edge case of the extraction rules."""

import datetime as dt
from contextlib import redirect_stdout
from io import StringIO

from linewise.plans import lookups

T0 = dt.datetime(2026, 1, 1)

# Made-up emoticon-set documents, each exercising one rule.
EMOTE_DOCS = [
    (1, '{"emoticons":[{"regex":":)"},{"regex":"Kappa"},{"regex":":)"}]}'),   # ok, duplicates kept
    (2, "not json"),                                                          # malformed
    (3, '{"emoticons":[]}'),                                                  # empty
    (4, '{"other":[1]}'),                                                     # missing array
    (5, '{"emoticons":null}'),                                                # null array
    (6, '{"emoticons":{"regex":"x"}}'),                                       # not an array
    (7, '{"emoticons":[{"regex":"a"},{"id":3}]}'),                            # element without regex
    (8, '{"emoticons":[{"regex":1},{"regex":true},{"regex":null},{"regex":{"a":1}},{"regex":[1]},{"regex":"q\\"t"}]}'),
    (9, '{"emoticons":[{"regex":"a"},5]}'),                                   # element not an object
    (10, '{"emoticons":[{"regex":"\\\\:-?\\\\}"}]'),                          # truncated
]


def _docs(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=i), j) for i, j in rows], "doc_id long, fetched_at timestamp, json string"
    )


def test_document_status(spark):
    got = {r.doc_id: r.status for r in lookups.document_errors(
        _docs(spark, EMOTE_DOCS), "emote_sets", lookups.EMOTICON_FIELD, lookups.EMOTICON_REQUIRES).collect()}
    assert got == {1: "ok", 2: "malformed", 3: "empty", 4: "bad_array", 5: "bad_array", 6: "bad_array",
                   7: "bad_element", 8: "ok", 9: "bad_element", 10: "malformed"}


def test_values(spark):
    rows = lookups.emoticon_vocabulary_of(_docs(spark, EMOTE_DOCS)).orderBy("doc_id", "idx").collect()
    assert [(r.doc_id, r.idx, r.value) for r in rows] == [
        (1, 0, ":)"), (1, 1, "Kappa"), (1, 2, ":)"),
        (8, 0, "1"), (8, 1, "true"), (8, 2, "null"), (8, 3, ""), (8, 4, ""), (8, 5, 'q"t'),
    ]


def test_of_a_repeated_key_the_last_value_counts(spark):
    docs = _docs(spark, [(1, '{"emoticons":null,"emoticons":[{"regex":1,"id":2,"regex":20.0},{"regex":"a"}]}'), (2, '{"emoticons":[{"regex":"a"}],"emoticons":[]}')])
    assert [(r.doc_id, r.idx, r.value) for r in lookups.emoticon_vocabulary_of(docs).orderBy("idx").collect()] == [(1, 0, "20.0"), (1, 1, "a")]
    found = lookups.document_errors(docs, "emote_sets", lookups.EMOTICON_FIELD, lookups.EMOTICON_REQUIRES).collect()
    assert {r.doc_id: r.status for r in found} == {1: "ok", 2: "empty"}


def test_vocabulary_is_earliest_usable_document(spark):
    docs = [(1, "broken"), (2, '{"emoticons":[{"regex":"b"},{"regex":"b"}]}'), (3, '{"emoticons":[{"regex":"c"}]}')]
    assert [r.token for r in lookups.vocabulary_of(_docs(spark, docs)).collect()] == ["b"]


def test_a_chosen_document_is_parsed_without_the_others(spark, scratch):
    _docs(spark, [(1, "broken"), (2, '{"emoticons":[{"regex":"b"}]}'), (3, '{"emoticons":[{"regex":"c"}]}')]).write.parquet(f"{scratch}/docs")
    vocabulary = lookups.vocabulary_of(spark.read.parquet(f"{scratch}/docs"))
    with redirect_stdout(StringIO()) as plan:
        vocabulary.explain("formatted")
    assert "EqualTo(doc_id,2)" in plan.getvalue() and "Join" not in plan.getvalue()


def test_vocabulary_changes(spark):
    docs = [(1, '{"emoticons":[{"regex":"a"},{"regex":"b"}]}'), (2, "bad"),
            (3, '{"emoticons":[{"regex":"b"},{"regex":"c"},{"regex":"c"}]}')]
    got = sorted((r.doc_id, r.value, r.change) for r in lookups.vocabulary_changes_of(_docs(spark, docs)).collect())
    assert got == [(3, "a", "removed"), (3, "c", "added")]


# Made-up top-streams listings.
LISTINGS = [
    (1, '{"streams":[' + ",".join(
        f'{{"viewers":{v},"channel":{{"name":"c{i}"}}}}' for i, v in enumerate([5, 50, 50, 7, 1, 2, 3, 4, 8, 9, 10, 11])
    ) + ',{"viewers":null,"channel":{"name":"nov"}},{"viewers":2.5,"channel":{"name":"dec"}}]}'),
    (2, '{"streams":[{"viewers":1,"channel":null}]}'),
    (3, '{"streams":[{"viewers":1,"channel":{"name":7}},{"viewers":2,"channel":{"name":" Sp"}}]}'),
]


def test_listings_and_top_channels(spark):
    docs = _docs(spark, LISTINGS)
    listed = lookups.listed_channels_of(docs)
    assert listed.where("doc_id = 2").count() == 0
    assert [(r.name, r.viewers) for r in listed.where("doc_id = 1 and idx >= 12").orderBy("idx").collect()] == [
        ("nov", None), ("dec", None)]
    top = lookups.top_channels_of(docs).where("doc_id = 1").orderBy("rnk").collect()
    assert [r.channel for r in top] == ["c1", "c2", "c11", "c10", "c9", "c8", "c3", "c0", "c7", "c6"]
    followed = lookups.followed_channels_of(docs).orderBy("rnk").collect()
    assert len(followed) == 10 and followed[0].channel == "c1"
    doc3 = lookups.top_channels_of(docs).where("doc_id = 3").orderBy("rnk").collect()
    assert [(r.channel, r.viewers) for r in doc3] == [(" Sp", 2), ("7", 1)]


def test_only_whole_json_documents_count_and_numbers_stay_as_written(spark):
    docs = [(1, '{"emoticons":[{"regex":2.0,"id":1},{"regex":1e3},{"regex":"-1 \\"2"},{"regex":1.50}]} \n'),
            (2, '{"emoticons":[{"regex":"a"}]} x'), (3, '{"emoticons":[{"regex":"a"}]}]'),
            (4, '{"emoticons":[{"regex":"a"}]}}'), (5, '{"emoticons":[{"regex":"a"}]}, {}'), (6, ""), (7, "null")]
    status = {r.doc_id: r.status for r in lookups.document_errors(
        _docs(spark, docs), "emote_sets", lookups.EMOTICON_FIELD, lookups.EMOTICON_REQUIRES).collect()}
    assert status == {1: "ok", **{i: "malformed" for i in range(2, 7)}, 7: "bad_array"}
    rows = lookups.emoticon_vocabulary_of(_docs(spark, docs)).orderBy("idx").collect()
    assert [r.value for r in rows] == ["2.0", "1e3", '-1 "2', "1.50"]
    listing = [(1, '{"streams":[{"viewers":12,"channel":{"name":7.0}},{"viewers":12.0,"channel":{"name":"b"}}]}')]
    listed = lookups.listed_channels_of(_docs(spark, listing)).orderBy("idx").collect()
    assert [r.name for r in listed] == ["7.0", "b"] and [r.viewers for r in listed] == [12, None]
