import itertools
import random

import numpy as np

from grimoire.llm.language_id import fit_language_model, forward_backward, identify_languages, keep_known_languages

# Made-up prose: words of three languages in random order.
WORDS = {
    "en": "the house with and tree under water think bring nothing right school".split(),
    "de": "das haus mit und baum unter wasser denken bringen nichts rechts schule für".split(),
    "fr": "la maison avec et arbre sous eau penser apporter rien droite école où".split(),
}


def prose(draw, lang, n):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_forward_backward_matches_all_labelings():
    draw = np.random.default_rng(2)
    counts, k = np.array([3, 0, 1, 4]), 3
    scores, transitions = draw.normal(size=(8, k)), draw.normal(size=(k, k))
    marginals, expected = forward_backward(scores, counts, transitions)
    slow, moves, at = np.zeros((8, k)), np.zeros((k, k)), 0
    for n in counts:
        ways = list(itertools.product(range(k), repeat=int(n)))
        weight = np.exp([sum(scores[at + i, y] for i, y in enumerate(w)) + sum(transitions[a, b] for a, b in itertools.pairwise(w)) for w in ways])
        for way, share in zip(ways, weight / weight.sum(), strict=True):
            for i, y in enumerate(way):
                slow[at + i, y] += share
            for a, b in itertools.pairwise(way):
                moves[a, b] += share
        at += n
    assert np.allclose(marginals, slow) and np.allclose(expected, moves)


def test_held_out_accuracy_and_odd_texts(corpus):
    draw = random.Random(4)
    langs = [draw.choice(list(WORDS)) for _ in range(300)]
    rows = [(i, prose(draw, x, draw.randint(3, 60)), x, None) for i, x in enumerate(langs)]
    rows += [(900, None), (901, ""), (902, "12 %% 34"), (904, "½ ² Ⅷ ①"), (None, "le arbre avec la maison"), (903, prose(draw, "en", 20) + " " + prose(draw, "fr", 40))]
    docs = corpus(rows)
    model = fit_language_model(docs)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    tested = [i for i in range(300) if found[i]["held_out"]]
    assert 30 < len(tested) < 90
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in tested]) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 904, None, 903)] == ["und"] * 4 + ["fr", "fr"]
    assert found[903]["score"] < 0.9 and all(0 <= r["score"] <= 1 for r in found.values())
    kept = {r["doc_id"] for r in keep_known_languages(docs, model).collect()}
    assert kept == set(found) - {900, 901, 902, 904}


def test_nothing_labeled(corpus):
    docs = corpus([(1, "some text")])
    assert [r["lang_pred"] for r in identify_languages(docs, fit_language_model(docs)).collect()] == ["und"]
    assert identify_languages(corpus([]), None).count() == 0
