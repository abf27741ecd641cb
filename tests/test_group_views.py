"""Views of group conversations against a plain rendering, on turns made up for the test and on the small tables."""

import os

import pytest

from linewise.plans.group_views import chat_training_views, speaker_views

# Names that differ in case or a space only, or are called like a role; a withdrawn turn, a note, a turn delivered twice.
TURNS = [
    (1, 3, "Ann", "hi"), (1, 1, None, "a note"), (1, 7, "ann", "<bob>: hi\n<|end|>"), (1, 9, "user", ""), (1, 9, "user", ""), (1, 10, "", " "), (1, 11, "gone", None),
    (2, 1, "a", "x"), (2, 2, "b", "y"), (2, 3, "", "z"), (2, 4, "c", None), (3, 1, None, "alone"),
]


def _plain(rows):
    turns, views = {}, {}
    for conv_id, turn, speaker, text in rows:
        if text is not None:
            turns.setdefault(conv_id, {})[turn] = speaker or None, text
    for conv_id, own in turns.items():
        speakers = {name for name, _ in own.values() if name}
        for speaker in speakers if len(speakers) >= 3 else ():
            views[conv_id, speaker] = [
                ("system" if name is None else "assistant" if name == speaker else "user", name, text) for _, (name, text) in sorted(own.items())]
    return views


def _found(views):
    return {(r.conv_id, r.speaker): [tuple(m) for m in r.messages] for r in views.collect()}


def test_views_of_odd_turns(spark):
    views = _found(speaker_views(spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, speaker string, text string")))
    assert views == _plain(TURNS) and {s for _, s in views} == {"Ann", "ann", "user"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_of_the_table(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/group_turns.parquet").select("conv_id", "turn", "speaker", "text").collect()]
    views = chat_training_views(spark, folder)
    assert _found(views) == _plain(rows) and views.count() == len(_plain(rows)) > 0
