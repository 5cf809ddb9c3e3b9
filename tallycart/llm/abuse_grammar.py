"""Grammar for scoring abusive clauses, composed of five weighted transducers over word classes.

The first two rewrite insults and threats to the ``ABUSE`` symbol. The others pass symbols through
unchanged, increasing the weight when the clause addresses someone and decreasing it for negation
or reported speech.
"""

from tallycart.llm.transducers import compose, build_transducer

SYMBOLS = range(12)
(
    WORD,
    INSULT,
    BOOSTER,
    INTENT,
    HARM,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    END,
    ABUSE,
) = SYMBOLS

# Lexicon for each word class in English, German, French and Spanish. More insults are learned.
WORDS_BY_SYMBOL = {
    INSULT: """
        idiot idiots moron morons imbecile cretin stupid dumbass jerk loser losers scum bastard
        asshole bitch dimwit halfwit pathetic worthless dummkopf trottel arschloch abschaum
        imbécile crétin abruti connard salaud idiota imbécil estúpido gilipollas escoria
    """,
    BOOSTER: "absolute bloody complete damn fucking total utter verdammter sale maldito",
    INTENT: "will i'll we'll shall gonna going should werde werden vais allons voy vamos",
    HARM: """
        kill murder hurt stab strangle shoot punch torture destroy
        töte erwürge tuer étrangler matar estrangular
    """,
    TARGET: "you you're your yourself yourselves dich euch bist toi vous eres usted",
    NEGATION: """
        not never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        nicht kein keine niemals pas jamais no nunca
    """,
    REPORT: """
        said says wrote writes called calls calling quoted claimed reported shouted accused
        sagte schrieb nannte dit écrit traité dijo escribió llamó
    """,
}

# Number of subsequent words in the scope of an intent marker, a harm verb and a negation.
_INTENT_REACH = 5
_HARM_REACH = 2
_NEGATION_REACH = 4


def _insult_transition(boosted: bool, symbol: int):
    """Emit ``ABUSE`` for an insult, weighted higher after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.25 if boosted else 1.0
    return symbol == BOOSTER, symbol, 1.0


def _threat_transition(reach: tuple[int, int], symbol: int):
    """Emit ``ABUSE`` for harm aimed at a person, not an object, weighted higher with intent."""
    intent, harm = reach
    if symbol == TARGET and harm:
        return (0, 0), ABUSE, 3.0 if intent else 1.5
    intent = _INTENT_REACH if symbol == INTENT else max(intent - 1, 0)
    harm = _HARM_REACH if symbol == HARM else max(harm - 1, 0)
    return ((0, 0) if symbol == PAUSE else (intent, harm)), symbol, 1.0


def _target_transition(addressed: bool, symbol: int):
    """Track whether the clause addresses someone, which doubles its final weight."""
    return addressed or symbol == TARGET, symbol, 1.0


def _negation_transition(reach: int, symbol: int):
    """Downweight abuse within the scope of a negation. A pause ends the scope."""
    weight = 0.1 if symbol == ABUSE and reach else 1.0
    return (
        {NEGATION: _NEGATION_REACH, PAUSE: 0}.get(symbol, max(reach - 1, 0)),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int):
    """Downweight abuse in reported speech: after a reporting verb or inside quotation marks."""
    reported, quoted = state
    weight = 0.15 if symbol == ABUSE and (reported or quoted) else 1.0
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


RULE_TRANSDUCERS = (
    build_transducer(len(SYMBOLS), False, _insult_transition),
    build_transducer(len(SYMBOLS), (0, 0), _threat_transition),
    build_transducer(
        len(SYMBOLS),
        False,
        _target_transition,
        lambda addressed: 2.0 if addressed else 1.0,
    ),
    build_transducer(len(SYMBOLS), 0, _negation_transition),
    build_transducer(len(SYMBOLS), (False, False), _reported_speech_transition),
)
GRAMMAR = compose(*RULE_TRANSDUCERS)
