"""Benchmark copies that differ in letter case, in single slots, or that are short or all names and numbers."""

from __future__ import annotations

from keyedflow.llm import template_leaks

# All questions are made up for the tests.
STORY = (
    "On Monday the baker Peter sold 14 loaves of dark bread to a small inn near the old harbour, "
    "and before closing time another guest of that inn came by and asked whether Peter could bake 30 more."
)
FILLER = "some plain words stand around the question here "


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = template_leaks.find_leaks(docs, benchmark).collect()
    return {(r.doc_id, r.item_id): (r.n_words, r.verbatim) for r in found}


def test_copies_in_any_letter_case_are_found(spark):
    other = "Die Straße nach Übersee führt an Ämtern vorbei und endet später im Örtchen Ärmelhausen am Fluss"
    texts = [FILLER + change(item) + " " + FILLER for item in (STORY, other) for change in (str.upper, str.lower, str.title)]
    got = leaks(spark, texts, [STORY, other])
    assert got == {(i, i // 3): (len((STORY, other)[i // 3].split()), True) for i in range(6)}


def test_one_altered_slot_does_not_hide_a_copy(spark):
    altered = STORY.replace("whether Peter", "whether Oscar")
    renamed = STORY.replace("Peter", "Oscar").replace("14", "25").replace("Monday", "Friday")
    got = leaks(spark, [altered, renamed, STORY[:40]], [STORY])
    assert set(got) == {(0, 0), (1, 0)}
    assert got[0, 0] == (STORY.split().index("Peter", 6), True) and got[1, 0] == (len(STORY.split()), False)


def test_short_items_and_items_of_names_and_numbers_are_found(spark):
    numbers = "12 15 18 21 24 27 30 33 36 39 42 45 48 51"
    names = "Anna Berta Clara Dora Emma Frieda Greta Hanna Ida Jana"
    dense = "Anna Berta 12 Clara 15 shared the cake evenly today"
    short = "Which river crosses Vienna?"
    items = [numbers, names, dense, short]
    texts = [FILLER + item + " " + FILLER for item in items]
    changed = FILLER + "Paula Rita 13 Sara 17 shared the cake evenly today"
    got = leaks(spark, [*texts, changed, "which river crosses a town", numbers.replace("1", "7")], items)
    assert got == {(i, i): (len(item.split()), True) for i, item in enumerate(items)} | {(4, 2): (10, False)}
