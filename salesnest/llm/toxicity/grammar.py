"""Five weighted transducers composed into one finite-state machine over token classes.

A symbol is a set of tags that initially holds only the token class. Each transducer reads a symbol,
emits it with tags added or removed, and may attach named weights to the arc. A matched clause's
weights are on its closing arc, and their product is the probability that the clause is toxic.
"""

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

Symbol = frozenset[str]
Pattern = tuple[str, ...]
Arc = tuple[Hashable, Symbol, Pattern]

# A "slight" is an insult term that also has non-toxic uses.
TRIGGER_CLASSES = ("insult", "slight", "violence")
WORD_CLASSES = (
    *TRIGGER_CLASSES,
    "intent",
    "target",
    "writer",
    "negator",
    "report",
    "filler",
    "word",
)
CLAUSE_BOUNDARIES = frozenset({"pause", "stop", "quote", "unquote", "break"})
# Number of words, excluding fillers, in the scope of a negator or intent marker.
SCOPE_WINDOW = 2

DEFAULT_WEIGHTS = {
    "slight": 0.75,
    "insult": 0.9,
    "insults": 0.98,
    "threat": 0.97,
    "unaimed_insult": 0.5,
    "unaimed_threat": 0.15,
    "negated": 0.08,
    "reported": 0.25,
}


class Transducer(NamedTuple):
    """A deterministic transducer. ``step(state, symbol)`` returns (next state, output, weights)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose transducers so ``second`` reads the output of ``first``; their weights multiply."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weights = first.step(state[0], symbol)
        second_state, output, second_weights = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weights + second_weights

    return Transducer((first.start, second.start), step)


def compile_clause_grammar() -> list[dict[str, tuple[int, Pattern]]]:
    """Build the transition table that maps state and token class to next state and weights."""
    machine = reduce(
        compose,
        [
            Transducer(0, _step_insult),
            Transducer((0, False), _step_threat),
            Transducer(False, _step_target),
            Transducer((0, False), _step_negation),
            Transducer(("own", None), _step_reported_speech),
        ],
    )
    states = [machine.start]
    state_ids = {machine.start: 0}
    transitions = []
    for state in states:
        row = {}
        for token_class in (*WORD_CLASSES, *sorted(CLAUSE_BOUNDARIES)):
            next_state, _, weights = machine.step(state, frozenset({token_class}))
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            row[token_class] = (state_ids[next_state], weights)
        transitions.append(row)
    return transitions


def _step_insult(force: int, symbol: Symbol) -> Arc:
    """Tag insults as hits and weight the clause by severity, counting two slights as one insult."""
    if symbol & {"insult", "slight"}:
        return min(force + (2 if "insult" in symbol else 1), 3), symbol | {"hit"}, ()
    if force and symbol & CLAUSE_BOUNDARIES:
        return (
            0,
            symbol | {"match", "insulting"},
            (("slight", "insult", "insults")[force - 1],),
        )
    return force, symbol, ()


def _step_threat(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Tag violence terms in the scope of an intent marker, as in "will hurt"."""
    scope, has_threat = state
    if symbol & CLAUSE_BOUNDARIES:
        if has_threat and "match" not in symbol:
            return (0, False), symbol | {"match"}, ("threat",)
        return (0, False), symbol, ()
    if "violence" in symbol and scope:
        return (0, True), symbol | {"hit"}, ()
    return (_update_scope(symbol, "intent", scope), has_threat), symbol, ()


def _step_target(aimed: bool, symbol: Symbol) -> Arc:
    """Down-weight a matched clause that has no target."""
    if not symbol & CLAUSE_BOUNDARIES:
        return aimed or "target" in symbol, symbol, ()
    if "match" in symbol and not aimed:
        return (
            False,
            symbol,
            ("unaimed_insult" if "insulting" in symbol else "unaimed_threat",),
        )
    return False, symbol, ()


def _step_negation(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Remove hits in a negator's scope, and down-weight the clause if no hits remain."""
    scope, has_unnegated_hit = state
    if symbol & CLAUSE_BOUNDARIES:
        return (
            (0, False),
            symbol,
            ("negated",) if "match" in symbol and not has_unnegated_hit else (),
        )
    if "hit" in symbol:
        return (state, symbol - {"hit"}, ()) if scope else ((0, True), symbol, ())
    return (_update_scope(symbol, "negator", scope), has_unnegated_hit), symbol, ()


def _step_reported_speech(state: tuple[str, str | None], symbol: Symbol) -> Arc:
    """Down-weight a clause whose hits are all quoted or follow a reporting verb in their sentence.

    First-person reports, as in "I told you", are still attributed to the writer.
    """
    voice, speaker = state
    if voice == "first_person" and "filler" not in symbol:
        voice = "own"
    elif voice == "own" and symbol & {"writer", "report"}:
        voice = "first_person" if "writer" in symbol else "attributed"
    if "hit" in symbol:
        return (voice, "writer" if voice == "own" else speaker or "other"), symbol, ()
    if voice == "quoted" and symbol & {"quote", "unquote"}:
        voice = "own"
    elif "quote" in symbol:
        voice = "quoted"
    elif "break" in symbol or ("stop" in symbol and voice == "attributed"):
        voice = "own"
    if symbol & CLAUSE_BOUNDARIES:
        return (voice, None), symbol, ("reported",) if speaker == "other" else ()
    return (voice, speaker), symbol, ()


def _update_scope(symbol: Symbol, cue_class: str, scope: int) -> int:
    if cue_class in symbol:
        return SCOPE_WINDOW
    return scope if symbol & {"filler", "intent"} else max(scope - 1, 0)
