"""Toxicity of made-up texts with invented insults."""

import random

from storelens.llm import toxicity

PLAIN = [a + b for a in ("lor", "dol", "sit", "con", "ame", "zor") for b in ("em", "ipsa", "tur", "an", "is", "ogram")]


def document(rng, toxic, words=60):
    text = rng.choices(PLAIN, k=words)
    for _ in range(rng.randrange(2, 5) if toxic else 0):
        text.insert(rng.randrange(len(text)), rng.choice(["blarfen", "blarfy", "zorgle", "zorgles"]))
    return " ".join(text)


def test_held_out_texts_disguises_and_exceptions(spark):
    rng = random.Random(9)
    rows = [(document(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)] + [(None, 1), ("x", None)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(e.startswith("blar") for e in lexicon.entries) and "lorem" not in lexicon.entries
    tests = [(i, document(rng, i % 2), i % 2) for i in range(200)]
    tests += [(900, "BLАRFEN sit " * 3, 1), (901, "dolem bl4rfy z0rgle " * 2, 1), (902, "zorogram zorem " * 9, 0),
              (903, "ablarfen consis", 0), (904, None, 0), (905, "", 0), (906, document(rng, 0, 100_000), 0)]
    docs = spark.createDataFrame(tests, "doc_id long, text string, score int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, lexicon).collect()}
    assert {i: int(got[i] >= 0.5) for i, _, _ in tests} == {i: y for i, _, y in tests}
    assert toxicity.score(docs.limit(0), lexicon).count() == 0


def test_rare_languages_and_rare_short_insults(spark):
    rng = random.Random(2)
    other = ["".join(rng.choices("бгджзлпфцчш", k=6)) for _ in range(20)]

    def rare(insult):
        return " ".join(rng.choices(other, k=40) + [insult] * 2)
    rows = [(document(rng, i % 2), i % 2) for i in range(2400)]
    rows += [(rare("жлобыш"), 1) for _ in range(14)] + [(rare(""), 0) for _ in range(14)]
    rows += [(document(rng, 0) + " fub", 1) for _ in range(14)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(rare("жлобыш"), 1), (rare(""), 0), (document(rng, 0) + " fub.", 1), (document(rng, 0) + " fubar", 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(tests)], "doc_id long, text string")
    got = {r.doc_id: int(r.score >= 0.5) for r in toxicity.score(docs, lexicon).collect()}
    assert got == {i: y for i, (_, y) in enumerate(tests)}


def test_scripts_without_spaces(spark):
    # Made-up strings of characters; the invented insult is the same two in a row.
    rng = random.Random(4)
    letters = [chr(0x4E00 + 7 * i) for i in range(300)]

    def run(toxic):
        text = rng.choices(letters, k=60)
        text.insert(rng.randrange(1, 60), "\u9f98\u9f99" if toxic else "")
        return "".join(text)
    lexicon = toxicity.learn(spark.createDataFrame([(run(i % 2), i % 2) for i in range(400)], "text string, toxic int"))
    docs = spark.createDataFrame([(i, run(i % 2)) for i in range(40)], "doc_id long, text string")
    assert all((r.score >= 0.5) == r.doc_id % 2 for r in toxicity.score(docs, lexicon).collect())


def test_line_ends_part_words_too():
    automaton = toxicity.Lexicon({"blar": 5.0}, []).automaton()
    assert toxicity.weigh("blarfen " + "lorem " * 1000, automaton) == toxicity.weigh("blarfen " + "lorem\n" * 1000, automaton)


def test_labelled_texts_are_chosen_by_their_labels(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(100)], "doc_id long, toxic int")
    rows = toxicity.labelled_texts(docs, labels, 20).collect()
    assert 10 < len(rows) < 80 and all(r.text == str(r.doc_id) and r.toxic == r.doc_id % 2 and r.doc_id % 5 for r in rows)


def test_an_exception_cancels_the_entry_it_starts_with():
    automaton = toxicity.Lexicon({"blar": 5.0}, ["blarney"]).automaton()
    assert toxicity.weigh("blarney blarneys", automaton)[2] == ["blar"]


def test_without_both_labels_every_text_scores_alike(spark):
    rows = spark.createDataFrame([("a b", 0)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.score(docs, toxicity.learn(rows)).first().score < 0.5
    assert toxicity.score(docs, toxicity.learn(rows.limit(0))).first().score < 0.5
