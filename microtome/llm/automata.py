"""Compiles a text template with optional and replaceable regions into a word-level NFA.

Templates use SPDX licence template markup:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and may be nested.
- ``<<var;name="holder";match=".+">>`` is a replaceable region. Its ``match`` may list literal
  alternatives, such as ``software|work``. Any other expression matches up to 24 arbitrary words;
  ``.+`` requires at least one.

All other text is mandatory. Matching is word-based and ignores case, punctuation and line breaks.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from microtome.llm.words import ASCII_SEPARATORS, build_word_rule

WORD_RULE = build_word_rule(ASCII_SEPARATORS, lower=True)
MAX_REPLACED_WORDS = 24

_TAG = re.compile(r"<<(beginOptional|endOptional|var)(;.*?)?>>", re.DOTALL)
_MATCH = re.compile(r'match="(.*?)"(?=;|\Z)', re.DOTALL)
_LITERAL_ALTERNATIVES = re.compile(r"[\w\s|-]*")
# Transition label that matches any word. Safe as a sentinel because real words are never empty.
_WILDCARD = b""


def tokenize_words(text: str) -> list[bytes]:
    """Split text into words, each with a leading space to match the ``Words.array`` format."""
    return [b" " + word for word in text.encode().translate(WORD_RULE).split()]


@dataclass
class _State:
    moves: dict[bytes, list[int]] = field(default_factory=dict)
    skips: list[int] = field(default_factory=list)


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA) whose last state is the accepting state.

    ``mandatory`` lists the word sequences that every match contains, and ``longest`` is an upper
    bound on match length in words. Together they let callers prefilter candidate regions.
    """

    def __init__(self, template: str):
        self._states = [_State()]
        self.mandatory: list[list[bytes]] = []
        optional_stack = []
        parts = _TAG.split(template) + [None, None]
        for literal, tag, attributes in zip(parts[0::3], parts[1::3], parts[2::3]):
            words = tokenize_words(literal)
            self._add_words(len(self._states) - 1, words)
            if words and not optional_stack:
                self.mandatory.append(words)
            if tag == "var":
                self._add_replaceable(_MATCH.search(attributes or ""))
            elif tag == "beginOptional":
                optional_stack.append(self._add_junction([len(self._states) - 1]))
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                self._add_junction([optional_stack.pop(), len(self._states) - 1])
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template needs mandatory wording and must close its regions"
            )
        self.longest = sum(bool(state.moves) for state in self._states)
        self._closures = self._follow_skips()

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (start, end) of the longest match, if any, ending at each word."""
        accept_state = len(self._states) - 1
        # Maps each active state to the start position of its match, ordered earliest first.
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            for state in self._closures[0]:
                active.setdefault(state, position)
            previous, active = active, {}
            for state, start in previous.items():
                transitions = self._states[state].moves
                for target in transitions.get(word, []) + transitions.get(
                    _WILDCARD, []
                ):
                    for next_state in self._closures[target]:
                        active.setdefault(next_state, start)
            if accept_state in active:
                yield active[accept_state], position + 1

    def _add_words(self, state: int, words: Sequence[bytes]) -> int:
        for word in words:
            self._states[state].moves.setdefault(word, []).append(len(self._states))
            state = len(self._states)
            self._states.append(_State())
        return state

    def _add_junction(self, sources: Sequence[int]) -> int:
        """Append a state with an epsilon transition from each source, and return its index."""
        for source in sources:
            self._states[source].skips.append(len(self._states))
        self._states.append(_State())
        return len(self._states) - 1

    def _add_replaceable(self, match: re.Match | None) -> None:
        expression = match[1] if match else ".*"
        entry_state = len(self._states) - 1
        if _LITERAL_ALTERNATIVES.fullmatch(expression):
            exit_states = [
                self._add_words(entry_state, tokenize_words(choice))
                for choice in expression.split("|")
            ]
        else:
            last_state = self._add_words(entry_state, [_WILDCARD] * MAX_REPLACED_WORDS)
            exit_states = range(entry_state + (expression == ".+"), last_state + 1)
        self._add_junction(exit_states)

    def _follow_skips(self) -> list[set[int]]:
        closures = [{state} for state in range(len(self._states))]
        for state in reversed(range(len(self._states))):
            closures[state].update(
                *(closures[target] for target in self._states[state].skips)
            )
        return closures
