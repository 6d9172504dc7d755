"""A grammar for scoring abusive clauses, built by composing weighted finite-state transducers.

See Mohri, "Finite-state transducers in language and speech processing", 1997. A lexicon maps tokens to classes.
Each transducer consumes the output of the previous one, and weights are summed along the path:

    reported speech   suppresses insults and violent terms that are quoted or attributed to someone else
    negation          suppresses those in the scope of a negation
    insult            emits ABUSE for remaining insults, weighted higher when consecutive or after an intensifier
    threat            emits MENACE when the speaker states violent intent
    target            adds weight when ABUSE or MENACE is directed at a person

A bare insult scores 1, "you are an idiot" 2.5, "I will hurt you" 3.5, and "you are not an idiot" 0.1.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property, reduce

import ahocorasick


class Symbol(int, Enum):
    """Token classes for words and punctuation, plus two intermediate symbols passed between transducers."""

    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    SPEAKER = auto()
    PERSON = auto()
    YOURSELF = auto()
    NOT = auto()
    SAYING = auto()
    DEGREE = auto()
    LINK = auto()
    QUOTE = auto()
    STOP = auto()
    OTHER = auto()
    ABUSE = auto()
    MENACE = auto()


INSULT, VIOLENCE, INTENT, SPEAKER, PERSON, YOURSELF, NOT, SAYING = list(Symbol)[:8]
DEGREE, LINK, QUOTE, STOP, OTHER, ABUSE, MENACE = list(Symbol)[8:]

# English vocabulary for each closed class. Pass a different mapping to Lexicon to parse another language.
WORD_CLASSES = {
    word: symbol
    for symbol, words in {
        VIOLENCE: "beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle torture",
        INTENT: "'ll going gonna shall wanna want will",
        SPEAKER: "i we",
        PERSON: "he her him she them they u ur you your",
        YOURSELF: "yourself yourselves",
        NOT: "'t cannot hardly neither never no nobody nor not",
        SAYING: "accused called calling calls claimed claims quoted reported said says shouted told wrote yelled",
        DEGREE: "absolute bloody complete damn fucking really so such total totally utter very",
        LINK: "'d 'm 're 's 've a all am an and are be being is just of or the think to was were",
        QUOTE: '" “ ” « »',
        STOP: ". ! ? ; but",
    }.items()
    for word in words.split()
}

# Seed insults that need no labeled data, mapped to the probability that the word is used as an insult.
SEED_INSULTS = {
    **dict.fromkeys(
        "asshole bastard cretin dimwit dumbass halfwit idiot idiots imbecile jerk loser".split(),
        0.95,
    ),
    **dict.fromkeys(
        "losers lowlife moron moronic morons scum scumbag stupid twit".split(), 0.95
    ),
    **dict.fromkeys(
        "brainless disgusting dumb fool idiotic pathetic ugly vile worthless".split(),
        0.7,
    ),
    **dict.fromkeys(
        "clown filth freak garbage parasite pig trash useless vermin".split(), 0.4
    ),
}

STEM_LENGTHS = range(4, 8)

Arc = tuple[Hashable, Symbol, float]

_TOKEN_PATTERN = re.compile(r"""'(?:t|d|m|s|ll|re|ve)\b|[^\W_]+|[.!?;,"“”«»]""")


@dataclass(frozen=True)
class Transducer:
    """A deterministic, complete FST with start state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[dict[Symbol, Arc]]

    @classmethod
    def of(cls, **states: Mapping[Symbol | None, str | Arc]) -> "Transducer":
        """Compile a transducer from named states. The first is the start state.

        An arc given as just a state name emits its input symbol with zero weight. The key None defines the
        default arc. If a state has no default, unmatched symbols follow the start state's arcs.
        """
        start = next(iter(states))

        def transition(state: str, symbol: Symbol) -> Arc:
            arc = (
                states[state].get(symbol)
                or states[state].get(None)
                or states[start].get(symbol, start)
            )
            return (arc, symbol, 0.0) if isinstance(arc, str) else arc

        return cls._reachable(start, transition)

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(state_pair: tuple[int, int], symbol: Symbol) -> Arc:
            state, intermediate, weight = self.arcs[state_pair[0]][symbol]
            other_state, output, other_weight = other.arcs[state_pair[1]][intermediate]
            return (state, other_state), output, weight + other_weight

        return self._reachable((0, 0), transition)

    @classmethod
    def _reachable(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> "Transducer":
        state_ids, arcs = {start: 0}, []
        while len(arcs) < len(state_ids):
            row = {
                symbol: transition(list(state_ids)[len(arcs)], symbol)
                for symbol in Symbol
            }
            arcs.append(
                {
                    sym: (state_ids.setdefault(dst, len(state_ids)), *rest)
                    for sym, (dst, *rest) in row.items()
                }
            )
        return cls(arcs)


REPORTED_SPEECH = Transducer.of(
    own={QUOTE: "quoted", SAYING: "reported", SPEAKER: "speaker"},
    speaker={SAYING: "own", LINK: "speaker"},
    reported={
        STOP: "own",
        QUOTE: "quoted",
        INSULT: ("reported", OTHER, 0.1),
        VIOLENCE: ("reported", OTHER, 0.0),
        None: "reported",
    },
    quoted={
        QUOTE: "own",
        INSULT: ("quoted", OTHER, 0.1),
        VIOLENCE: ("quoted", OTHER, 0.0),
        None: "quoted",
    },
)
NEGATION = Transducer.of(
    plain={NOT: "negated"},
    negated={
        **dict.fromkeys([LINK, DEGREE, INTENT, PERSON], "negated"),
        INSULT: ("negated", OTHER, 0.1),
        VIOLENCE: ("plain", OTHER, 0.0),
    },
)
INSULTS = Transducer.of(
    plain={INSULT: ("heated", ABUSE, 1.0), DEGREE: ("heated", LINK, 0.0)},
    heated={INSULT: ("heated", ABUSE, 1.25), LINK: "heated"},
)
THREATS = Transducer.of(
    plain={SPEAKER: "speaker", VIOLENCE: "command"},
    speaker={INTENT: "intent", LINK: "speaker"},
    intent={
        VIOLENCE: ("plain", MENACE, 0.25),
        OTHER: "aside",
        **dict.fromkeys([LINK, INTENT, PERSON], "intent"),
    },
    aside={VIOLENCE: ("plain", MENACE, 0.25), **dict.fromkeys([LINK, PERSON], "aside")},
    command={YOURSELF: ("plain", OTHER, 3.0)},
)
TARGETS = Transducer.of(
    nobody={PERSON: "addressed", ABUSE: "abused", MENACE: "menaced"},
    addressed={ABUSE: ("addressed", ABUSE, 1.5), LINK: "addressed", OTHER: "near"},
    near={ABUSE: ("addressed", ABUSE, 0.75), LINK: "near"},
    abused={PERSON: ("addressed", PERSON, 0.5)},
    menaced={PERSON: ("addressed", PERSON, 3.25), LINK: "menaced"},
)
GRAMMAR = reduce(
    Transducer.then, [REPORTED_SPEECH, NEGATION, INSULTS, THREATS, TARGETS]
)


@dataclass(frozen=True)
class Lexicon:
    """Token classes and insult probabilities, by exact match in ``insults`` or else by prefix in ``stems``."""

    insults: Mapping[str, float]
    stems: Mapping[str, float]
    classes: Mapping[str, Symbol]

    def read(self, word: str) -> tuple[Symbol, float]:
        """Return the word's class and the weight multiplier for the arc that consumes it."""
        if word in self.classes:
            return self.classes[word], 1.0
        probability = self.insults.get(word)
        if probability is None and word[: STEM_LENGTHS[0]] in self._stem_starts:
            probability = max(
                self.stems.get(word[:length], 0.0) for length in STEM_LENGTHS
            )
        return (INSULT, probability) if probability else (OTHER, 1.0)

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield (lowercased clause, score) for each clause with a nonzero score."""
        for line in text.lower().replace("’", "'").split("\n"):
            # Skip lines with no insult or violent term, since they always score zero.
            if any(
                end < size or not line[end - size].isalnum()
                for end, size in self._triggers.iter(line)
            ):
                yield from self._parse(_TOKEN_PATTERN.findall(line))

    def _parse(self, tokens: list[str]) -> Iterator[tuple[str, float]]:
        weighted_symbols = [*map(self.read, tokens), (STOP, 1.0)]
        quote_indices = [
            index
            for index, (symbol, _) in enumerate(weighted_symbols)
            if symbol is QUOTE
        ]
        if len(quote_indices) % 2:
            weighted_symbols[quote_indices[-1]] = OTHER, 1.0
        state, clause_start, score = 0, 0, 0.0
        for index, (symbol, multiplier) in enumerate(weighted_symbols):
            state, _, weight = GRAMMAR.arcs[state][symbol]
            score += weight * multiplier
            if symbol is STOP:
                if score:
                    yield " ".join(tokens[clause_start:index]), score
                clause_start, score = index + 1, 0.0

    @cached_property
    def _stem_starts(self) -> frozenset[str]:
        return frozenset(stem[: STEM_LENGTHS[0]] for stem in self.stems)

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        trigger_words = (
            word
            for word, symbol in self.classes.items()
            if symbol in (VIOLENCE, INSULT)
        )
        # The automaton cannot be empty, so add a newline as a sentinel that never matches within a line.
        for word in [
            "\n",
            *trigger_words,
            *filter(self.insults.get, self.insults),
            *self.stems,
        ]:
            automaton.add_word(word)
        automaton.make_automaton()
        return automaton
