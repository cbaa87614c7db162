"""Leaked items are found with changed values; clean and inconsistent texts are not."""

from __future__ import annotations

import random

from snowgraph.llm import decontamination as dec

QUESTION = ("A farmer called {a} sells {x} kg of apples to {b} and keeps {y} kg at home. Then {a} "
            "buys {x} more boxes for the winter. How many boxes does the farmer own?")
ITEMS = [(1, QUESTION.format(a="Ann", b="Bob", x=12, y=7)), (2, "What is the capital city?"),
         (3, None), (4, ""), (5, "1 2 3 4 5 6 7 8 9 10 11 12"), (1, QUESTION.format(a="Ann", b="Bob", x=12, y=7))]


def found(spark, docs, items=ITEMS):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string, hash string")
    rows = dec.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    return {(r.doc_id, r.item_id): r.share for r in rows}


def test_finds_leaks(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = {
        10: f"{filler(90)}. {ITEMS[0][1]} {filler(9)}",
        12: QUESTION.format(a="Carla", b="Dan", x=90, y="1,000"),
        13: QUESTION.format(a="Carla", b="Dan", x=90, y=90),  # two values became one
        14: filler(20_000) + ". what is the capital city? " + filler(5), 15: filler(300),
        16: None, 17: "", 18: "5 6 7 8 9 10 11 12 13 14 15 16 17 18 19", 19: "The capital city is big",
    }
    rows = [(i, t, "x", None) for i, t in texts.items()] + [(10, texts[10], None, "y")]
    got = found(spark, rows)
    assert set(got) == {(10, 1), (12, 1), (14, 2)}
    assert got[10, 1] == got[12, 1] == got[14, 2] == 1


def test_names_that_open_sentences_may_change(spark):
    story = "{a} has 5 red apples. {b} gives {a} 3 more. {a} eats 2 of them. How many are left?"
    docs = [(1, story.format(a="Carla", b="Dan"), "x", None), (3, "multiply both numbers and write the sum below", "x", None)]
    items = [(1, story.format(a="Tom", b="Ann")), (2, "Multiply both numbers and write the sum below")]
    assert set(found(spark, docs, items)) == {(1, 1), (3, 2)}


def test_items_of_numbers_are_found_word_for_word(spark):
    items = [(1, "Compute 12 + 35 * 4 - 7."), (2, "42")]
    docs = [(1, "Now try this. Compute 12 + 35 * 4 - 7. It is 42.", "x", None),
            (2, "Compute 13 + 35 * 4 - 7.", "x", None)]
    assert found(spark, docs, items) == {(1, 1): 1}


def test_one_changed_value_hides_no_copy(spark):
    text = ITEMS[0][1].replace("buys 12", "buys 13")
    assert text != ITEMS[0][1]
    assert found(spark, [(1, text, "x", None)])[1, 1] >= 0.5


def test_german_nouns_are_no_names(spark):
    items = [(1, "Der Bauer verkauft 12 kg Mehl an die Mühle und behält 7 kg Zucker für den Winter im Keller."),
             (2, "Anna kauft 5 Äpfel auf dem Markt und gibt Ben 2 davon. Wie viele Äpfel hat Anna jetzt noch?")]
    docs = ["Der Lehrer zeigt 30 kg Sand an die Klasse und behält 9 kg Kies für den Garten im Hof.",
            "Clara kauft 9 Äpfel auf dem Markt und gibt Emil 4 davon. Wie viele Äpfel hat Clara jetzt noch?"]
    assert found(spark, [(i, t, "x", None) for i, t in enumerate(docs)], items) == {(1, 2): 1}


def test_number_words_are_numbers(spark):
    story = "A baker has {x} trays of rolls and sells {y} of them. Then she bakes {x} more trays. How many are left?"
    docs = [(1, story.format(x="eleven", y="seven"), "x", None), (2, story.format(x=9, y="5"), "x", None)]
    assert found(spark, docs, [(1, story.format(x="nine", y="five"))]) == {(1, 1): 1, (2, 1): 1}


def test_values_correspond_across_added_words(spark):
    first = "Every morning before the school opens its doors {a} carries two boxes up the stairs. "
    second = "Later that day when it rains {b} takes one box down again with {b} and a friend"
    item = [(1, first.format(a="Tom") + second.format(b="Tom"))]
    share = lambda text: found(spark, [(1, text, "x", None)], item).get((1, 1), 0)
    same = share(first.format(a="Carla") + "Much " + second.format(b="Carla"))
    other = share(first.format(a="Carla") + "Much " + second.format(b="Dan"))
    # The longer second part makes Tom Dan, which leaves the eight words before Carla of the first.
    assert same == 1 and other == (17 + 8) / 32


def test_two_changed_copies_in_one_document(spark):
    text = " ".join(QUESTION.format(a=a, b=b, x=x, y=3) for a, b, x in (("Carla", "Dan", 90), ("Eve", "Carla", 8)))
    assert found(spark, [(1, text, "x", None)]) == {(1, 1): 1}


def test_blocks_change_nothing(spark, monkeypatch):
    rows = [(1, ITEMS[0][1], "x", "y"), (2, ITEMS[1][1], "x", "y")]
    whole = found(spark, rows)
    monkeypatch.setattr(dec, "BLOCK", 9)
    assert found(spark, rows) == whole and len(whole) == 2


def test_empty_tables_and_removal(spark):
    assert found(spark, []) == {} == found(spark, [(1, "some text", "x", "y")], [])
    docs = spark.createDataFrame([(1, ITEMS[0][1]), (2, "clean"), (None, "clean"), (3, None)],
                                 "doc_id long, text string")
    kept = dec.remove_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "None"]
