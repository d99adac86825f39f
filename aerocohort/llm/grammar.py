"""Abuse detection grammar, built from weighted finite-state transducers over word classes.

Weights are multiplied along a path and summed across paths. Each path through the composed grammar
selects exactly one attack and weights it by context, so a clause's score is the sum over all its
attacks.
"""

from collections.abc import Callable, Hashable, Iterator
from functools import reduce
from typing import Any, NamedTuple

from aerocohort.llm.kernels.clauses import Automaton, Symbol

# Maximum distance, in words, at which an intent, target or negation cue affects an attack.
CUE_WINDOW_WORDS = 3

# Context multipliers applied to the weight of an attack.
INTENSIFIED = 1.5
INTENDED = 2.0
AIMED = 3.0
NEGATED = 0.1
REPORTED = 0.15

_ATTACKS = (Symbol.ABUSE, Symbol.MENACE)

Arcs = Iterator[tuple[Symbol, float, Hashable]]


class Transducer(NamedTuple):
    """Weighted FST: a start state, (output, weight, next state) arcs per input, final weights."""

    start: Hashable
    arcs: Callable[[Any, Symbol], Arcs]
    final: Callable[[Any], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def composed_arcs(state: tuple, symbol: Symbol) -> Arcs:
        for intermediate, first_weight, first_state in first.arcs(state[0], symbol):
            for output, second_weight, second_state in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_state, second_state)

    def final_weight(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), composed_arcs, final_weight)


def compile_automaton(transducer: Transducer) -> Automaton:
    """Build a transition table over the reachable states, discarding output symbols."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions = []
    for state in states:
        transitions.append([[] for _ in Symbol])
        for symbol in Symbol:
            for _, weight, next_state in transducer.arcs(state, symbol):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                transitions[-1][symbol].append((state_ids[next_state], weight))
    return Automaton(
        transitions, [transducer.final(state) for state in states], CUE_WINDOW_WORDS
    )


def build_abuse_grammar() -> Automaton:
    """Build the insult and threat automaton, weighted by target, negation and reported speech."""
    cascade = (
        Transducer(False, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer(
            (None, 0), _target_arcs, lambda state: float(state[0] is Symbol.ABUSE)
        ),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    )
    return compile_automaton(reduce(compose, cascade))


def _insult_arcs(intensified: bool, symbol: Symbol) -> Arcs:
    """Map insults to ``ABUSE``, upweighting those directly after an intensifier."""
    if symbol is Symbol.INSULT:
        yield Symbol.ABUSE, INTENSIFIED if intensified else 1.0, False
    else:
        yield symbol, 1.0, symbol is Symbol.INTENSIFIER


def _threat_arcs(intent: int, symbol: Symbol) -> Arcs:
    """Map violent verbs to ``MENACE``, upweighting those shortly after an intent cue."""
    if symbol is Symbol.VIOLENCE:
        yield Symbol.MENACE, INTENDED if intent else 1.0, 0
    else:
        yield symbol, 1.0, _update_cue_window(symbol, Symbol.INTENT, intent)


def _target_arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Arcs:
    """Select one attack. A nearby target upweights ``ABUSE``; ``MENACE`` requires one after it.

    The state holds the attack read so far and the number of words left in the target window.
    Only ``ABUSE`` states are accepting; ``MENACE`` becomes ``ABUSE`` once a target is found.
    """
    attack, words_left = state
    if attack is None and symbol is Symbol.ABUSE and words_left:
        yield symbol, AIMED, (Symbol.ABUSE, 0)
    elif attack is None and symbol in _ATTACKS:
        yield symbol, 1.0, (symbol, CUE_WINDOW_WORDS)
    elif attack is None:
        yield symbol, 1.0, (None, _update_cue_window(symbol, Symbol.TARGET, words_left))
    elif symbol is Symbol.TARGET and words_left:
        yield symbol, AIMED, (Symbol.ABUSE, 0)
    elif symbol not in _ATTACKS:
        yield symbol, 1.0, (attack, _update_cue_window(symbol, None, words_left))


def _negation_arcs(denial: int, symbol: Symbol) -> Arcs:
    """Downweight attacks that occur shortly after a negation."""
    weight = NEGATED if denial and symbol in _ATTACKS else 1.0
    yield symbol, weight, _update_cue_window(symbol, Symbol.NEGATION, denial)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: Symbol) -> Arcs:
    """Downweight attacks in quotes or after a reporting verb, as they aren't the author's own."""
    is_reported, in_quotes = state
    weight = REPORTED if (is_reported or in_quotes) and symbol in _ATTACKS else 1.0
    yield symbol, weight, (
        is_reported or symbol is Symbol.REPORT,
        in_quotes != (symbol is Symbol.QUOTE),
    )


def _update_cue_window(symbol: Symbol, cue: Symbol | None, words_left: int) -> int:
    """Return the number of words left in a cue's window. A pause closes it immediately."""
    if symbol is cue:
        return CUE_WINDOW_WORDS
    return 0 if symbol is Symbol.PAUSE else max(words_left - 1, 0)
