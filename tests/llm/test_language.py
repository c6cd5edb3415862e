"""Language of words and texts in made-up languages, and the chain's probabilities against all label sequences."""

import random
from itertools import product

import numpy as np

from storelens.llm import language

SOUNDS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ein", "ung", "ach"], "cc": ["ñó", "que", "llé", "os"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_probabilities_match_all_sequences():
    rng = np.random.default_rng(3)
    emission, moves, chains = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 5, 6, 9])
    got, expected = language.forward_backward(emission, np.exp(moves), chains)
    want, want_moves = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(chains, chains[1:]):
        odds = {s: np.exp(sum(emission[a + i, x] for i, x in enumerate(s)) + sum(moves[x, y] for x, y in zip(s, s[1:])))
                for s in product(range(3), repeat=b - a)}
        for s, odd in odds.items():
            for i, x in enumerate(s):
                want[a + i, x] += odd / sum(odds.values())
            for x, y in zip(s, s[1:]):
                want_moves[x, y] += odd / sum(odds.values())
    assert np.allclose(got, want) and np.allclose(expected, want_moves)


def test_pieces_of_long_chains_agree_with_the_whole_chain():
    rng = np.random.default_rng(4)
    emission, moves, chains = rng.normal(size=(1500, 4)), np.exp(2.5 * np.eye(4)), np.array([0, 1100, 1101, 1201, 1500])
    assert np.allclose(language.label_words(emission, moves, chains), language.forward_backward(emission, moves, chains)[0],
                       atol=1e-6)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang := rng.choice(list(SOUNDS)), rng.randrange(5, 60)), lang) for i in range(600)]
    docs = spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id % 3 > 0 or doc_id < 0"), 150)
    tests = [(i, t, lang) for i, t, lang in rows if i % 3 == 0]
    tests += [(1000, text(rng, "aa", 30) + " " + text(rng, "bb", 70), "bb"), (1001, text(rng, "cc", 60_000), "cc")]
    tests += [(2000, None, "und"), (2001, "", "und"), (2002, "12 ?! €", "und"), (2003, "\n\n", "und")]
    got = language.identify(spark.createDataFrame(tests, "doc_id long, text string, truth string"), model).collect()
    assert len(got) == len(tests) and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == r.truth for r in got if r.doc_id >= 1000)
    assert sum(r.lang_pred == r.truth for r in got) >= 0.98 * len(got)
    assert language.identify(docs.limit(0), language.learn(docs.limit(0))).count() == 0
    assert language.identify(docs, language.learn(docs.limit(0))).where("lang_pred <> 'und'").count() == 0
