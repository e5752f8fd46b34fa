"""Clauses read by the composed transducers, against a reading of every offence by itself."""

import itertools

import pytest

from loanlens.llm import clause_grammar as CG
from loanlens.llm import toxicity

TRUST = {"insult": 0.5, "insult_at": 0.8, "insult_denied": 0.3, "insult_reported": 0.45, "threat_at": 0.75, "threat_denied": 0.2, "threat_reported": 0.35}
KINDS = (0, CG.INSULT, CG.THREAT, CG.TARGET, CG.NEGATION, CG.REPORT, CG.INSULT | CG.TARGET)


def read_each(words):
    """The best class and weight over all offences, each read by itself."""
    aimed, reported = (any(m & mark for m, _ in words) for mark in (CG.TARGET, CG.REPORT))
    found = []
    for at, (marks, weight) in enumerate(words):
        denied = any(m & CG.NEGATION for m, _ in words[max(0, at - CG.NEGATION_REACH) : at])
        ending = "_denied" if denied else "_reported" if reported else "_at" if aimed else ""
        found += [(TRUST[kind + ending] * weight, kind + ending, weight) for kind, mark in (("insult", CG.INSULT), ("threat", CG.THREAT)) if marks & mark and (aimed or mark == CG.INSULT)]
    return max(found)[1:] if found else None


def test_automaton_equals_reading_every_offence():
    for n in range(6):
        for marks in itertools.product(KINDS, repeat=n):
            words = [(m, 1 - i / 10) for i, m in enumerate(marks)]
            assert CG.best_reading(words, TRUST) == read_each(words), marks


def test_contractions_deny_and_lone_words_stay_below_the_cut():
    grammar = toxicity.Grammar()
    # Clauses made up for the test.
    for denied, plain in [("You don't kill them", "you kill them"), ("you ISN’T an idiot", "you an idiot"), ("you can't be stupid", "you can be stupid")]:
        assert grammar.score(denied)[0] < 0.5 < grammar.score(plain)[0]
    assert grammar.score("you don't kill them") == pytest.approx(grammar.score("you never kill them"))
    assert grammar.score("a stupid rule")[0] < 0.5 and grammar.score("") == grammar.score("a plain rule")
