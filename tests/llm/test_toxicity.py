"""Toxicity scores: the automaton against edit distances, context, and held-out accuracy on made-up labelled texts."""

from __future__ import annotations

import random

from tessera.llm.toxicity import FuzzyLexicon, ToxicityModel, WordMemory, allowed_errors, choose_terms, score_toxicity, train_toxicity

INSULTS = ["nitwit", "blockhead", "scoundrel"]  # stand for the insults that a corpus would hold
COLUMNS = "doc_id bigint, text string, toxic int, score string, term string"


def distance_to_a_beginning(term: str, word: str) -> int:
    row = list(range(len(word) + 1))
    for i, letter in enumerate(term, 1):
        above, row = row, [i]
        for j, other in enumerate(word, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_automaton_finds_what_edit_distances_allow():
    draw = random.Random(1)
    terms = ["abc", "abcab", "abcabcabc", "bbacab", "acbacbaccab", "cab"]
    lexicon = FuzzyLexicon(terms, most_states=50)
    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(1, 13)))
        # The first letter must be right, so the rest is compared.
        errors = [(distance_to_a_beginning(t[1:], word[1:]), i) for i, t in enumerate(terms) if t[0] == word[0]]
        fewest = min((e for e, i in errors if e <= allowed_errors(terms[i])), default=None)
        found = lexicon.match(word)
        assert (found[1] if found else None) == fewest, word
        assert found is None or (fewest, found[0]) in errors


def test_terms_are_the_longest_beginnings_that_lose_no_or_few_documents():
    counts = {"nitw": 9, "nitwi": 9, "nitwit": 9, "nitwits": 3, "scou": 10, "scoun": 8, "scound": 7, "scount": 1}
    assert choose_terms(list(counts.items())) == ["nitwit", "scou", "scound"]


def test_quotation_lowers_the_score_and_address_raises_it():
    model = ToxicityModel(INSULTS, 0.1)
    model.shares = {(i, 0): 0.8 for i in range(3)}
    score = lambda text: model.score(WordMemory(model.lexicon).matches(text))
    assert score("a nitwit stood there") > 0.5 > score('the word "nitwit" is old')
    assert score("he wrote: what a nitwit") < score("what a nitwit") < score("you nitwit")
    assert score("“x” nitwit “y”") == score("nitwit")
    assert score("") == score("nothing to see") == 0.1


def test_held_out_documents(spark):
    """Insults, some misspelled, decide the labels of made-up texts; odd rows have a defined score."""
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioustrnlm", k=draw.randint(2, 8))) for _ in range(2000)]
    rows = []
    for i in range(1500):
        text, toxic = draw.choices(words, k=40), i % 5 == 0
        if toxic:
            insult = draw.choice(INSULTS)
            if draw.random() < 0.3:
                at = draw.randrange(1, len(insult))
                insult = insult[:at] + draw.choice("xyz") + insult[at + 1:]
            text.insert(draw.randrange(40), insult)
        rows.append((i, " ".join(text), int(toxic), "s", "t"))
    odd = [(5000, None, 1, "", ""), (5001, "", 0, "", ""), (5002, "calm " * 300_000 + "nitwit", None, "", ""), (5003, "nitwit", 7, "", ""), (5003, "nitwit", 7, "", "")]
    docs = spark.createDataFrame(rows + odd, COLUMNS)
    model = train_toxicity(docs.where("doc_id >= 500"))
    scores = {}
    for row in score_toxicity(docs, model).collect():
        scores.setdefault(row.doc_id, []).append(row.score)
    held_out = [(scores[i][0] >= 0.5, bool(toxic)) for i, _, toxic, _, _ in rows[:500]]
    assert sum(a == b for a, b in held_out) >= 490
    assert scores[5000] == scores[5001] and scores[5000][0] < 0.5 < scores[5002][0] and len(scores[5003]) == 2
    assert all(0 <= s <= 1 for found in scores.values() for s in found)
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0))).count() == 0
