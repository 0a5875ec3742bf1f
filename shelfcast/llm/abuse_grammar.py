"""A weighted grammar of abusive clauses, composed from five transducers over word classes.

Each accepting path through the *insult* or *threat* transducer marks one word as a match. The *target*, *negation* and
*reported speech* transducers then weight the match by its context, so "you are an idiot" scores much higher than
"he said you are not an idiot".
"""

from __future__ import annotations

from collections.abc import Iterator

from shelfcast.llm.transducers import Arc, Scorer, Transducer

OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, MATCH = range(8)

# English cue words by class. Words are split on apostrophes, so "ll" and "t" represent "'ll" and "n't".
CUES = {
    INSULT: """
        idiot idiots moron morons imbecile cretin dumbass halfwit dimwit stupid loser losers scum scumbag jerk
        bastard asshole bitch lowlife
    """,
    VIOLENCE: "kill murder hurt stab shoot strangle punch beat burn destroy",
    INTENT: "will ll shall gonna going should wanna go",
    TARGET: "you your yours yourself yourselves u ur",
    NEGATION: "not no never t cannot hardly nor",
    REPORT: "said says wrote writes told claimed claims called calling quoted reported alleged shouted",
}

_THREAT_WEIGHT, _INTENT_REACH = 1.5, 3
_TARGET_WEIGHT, _TARGET_REACH = 3.0, 4
# A violent verb with no nearby target is usually figurative, e.g. "we will kill the process".
_UNTARGETED_WEIGHTS = {INSULT: 1.0, VIOLENCE: 0.05}
_NEGATION_WEIGHT, _NEGATION_REACH = 0.05, 3
_REPORT_WEIGHT, _REPORT_REACH = 0.1, 8


def build_clause_scorer() -> Scorer:
    """Compile the full grammar into a scorer that takes the word classes of one clause."""
    insults = _build_insult_transducer().compose(
        _build_target_transducer(_UNTARGETED_WEIGHTS[INSULT])
    )
    threats = _build_threat_transducer().compose(
        _build_target_transducer(_UNTARGETED_WEIGHTS[VIOLENCE])
    )
    negation = _build_after_cue_transducer(NEGATION, _NEGATION_REACH, _NEGATION_WEIGHT)
    reported_speech = _build_after_cue_transducer(REPORT, _REPORT_REACH, _REPORT_WEIGHT)
    return (
        insults.union(threats)
        .compose(negation)
        .compose(reported_speech)
        .compile(symbols=MATCH, marker=MATCH)
    )


def _build_insult_transducer() -> Transducer:
    """Build a transducer that marks one insult as a match. The state tracks whether a match has been emitted."""

    def iter_arcs(matched: bool, symbol: int) -> Iterator[Arc]:
        yield matched, symbol, 1.0
        if symbol == INSULT and not matched:
            yield True, MATCH, 1.0

    return Transducer([False], iter_arcs, float)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that marks one violent verb shortly after an intent cue.

    The state is the number of words remaining in the cue's scope, or 'matched'.
    """

    def iter_arcs(state: int | str, symbol: int) -> Iterator[Arc]:
        if state == "matched":
            yield state, symbol, 1.0
            return
        yield _INTENT_REACH if symbol == INTENT else max(state - 1, 0), symbol, 1.0
        if symbol == VIOLENCE and state:
            yield "matched", MATCH, _THREAT_WEIGHT

    return Transducer([0], iter_arcs, lambda state: float(state == "matched"))


def _build_target_transducer(untargeted_weight: float) -> Transducer:
    """Build a transducer that weights a match by whether a target cue occurs shortly before or after it."""

    def iter_arcs(state: tuple[str, int], symbol: int) -> Iterator[Arc]:
        phase, remaining = state
        if (
            phase == "targeted"
            or remaining
            and symbol == (MATCH if phase == "before" else TARGET)
        ):
            yield ("targeted", 0), symbol, 1.0
        elif phase == "before" and symbol in (TARGET, MATCH):
            yield (
                "before" if symbol == TARGET else "after",
                _TARGET_REACH,
            ), symbol, 1.0
        else:
            yield (phase, max(remaining - 1, 0)), symbol, 1.0

    return Transducer(
        [("before", 0)],
        iter_arcs,
        lambda state: _TARGET_WEIGHT if state[0] == "targeted" else untargeted_weight,
    )


def _build_after_cue_transducer(cue: int, scope: int, weight: float) -> Transducer:
    """Build a transducer that applies ``weight`` to a match within ``scope`` words after ``cue``.

    The state is the number of words remaining in the cue's scope.
    """

    def iter_arcs(remaining: int, symbol: int) -> Iterator[Arc]:
        yield scope if symbol == cue else max(remaining - 1, 0), symbol, (
            weight if remaining and symbol == MATCH else 1.0
        )

    return Transducer([0], iter_arcs, lambda _: 1.0)
