"""Detects licence text: mentions of well-known licence names and full notices matching a template."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.llm.automata import WORD_RULE, Automaton, tokenize_words
from microtome.llm.frames import with_text_metrics
from microtome.llm.license_templates import TEMPLATES
from microtome.llm.words import Words

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_SPANS_TYPE = "array<struct<label string, first_word long, end_word long>>"
_SCHEMA = f"n_words long, mentions {_SPANS_TYPE}, notices {_SPANS_TYPE}"


def find_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Add columns that locate the licence mentions and notices in each document.

    Words are runs of ASCII letters, digits and all other scripts, with A to Z lower-cased. Spans
    use zero-based word offsets with an exclusive end, and are sorted by start, end and label.

    - ``n_words``: the word count
    - ``mentions``: the span of every occurrence of one of the ``phrases``
    - ``notices``: the spans that match a template, with overlapping spans merged per label
    - ``licenses``: the sorted, distinct labels of the mentions and notices
    - ``score``: 1 if there is a notice, 0.5 if there are only mentions, otherwise 0

    Rows are processed independently, without a shuffle, so duplicate rows are kept and get
    identical results. Null or empty text has no words or spans, long text is never truncated, and
    empty input produces empty output.
    """
    automata = [(label, Automaton(template)) for label, template in templates]
    labelled_phrases = [
        (label, tokenize_words(phrase))
        for phrase, label in phrases.items()
        if tokenize_words(phrase)
    ]
    search_phrases = [tokens for _, tokens in labelled_phrases] + [
        tokens for _, automaton in automata for tokens in automaton.mandatory
    ]

    def scan_batch(texts: pa.Array) -> dict:
        words = Words.split(texts, WORD_RULE)
        finder = _PhraseFinder(words, search_phrases)
        mentions = [[] for _ in range(len(texts))]
        template_matches = defaultdict(list)
        for label, tokens in labelled_phrases:
            for doc_index, start in zip(*finder.places(tokens)):
                mentions[doc_index].append((label, start, start + len(tokens)))
        for label, automaton in automata:
            for doc_index, start, end in _find_template_matches(
                words, finder, automaton
            ):
                template_matches[doc_index, label].append((start, end))
        notices = [[] for _ in range(len(texts))]
        for (doc_index, label), ranges in template_matches.items():
            notices[doc_index] += [
                (label, start, end) for start, end in _merge_ranges(ranges)
            ]
        return {
            "n_words": np.diff(words.bounds),
            "mentions": [sorted(spans, key=_span_sort_key) for spans in mentions],
            "notices": [sorted(spans, key=_span_sort_key) for spans in notices],
        }

    labels = F.array_sort(F.array_union("mentions.label", "notices.label"))
    score = (
        F.when(F.size("notices") > 0, 1.0)
        .when(F.size("mentions") > 0, 0.5)
        .otherwise(0.0)
    )
    return with_text_metrics(docs, text, scan_batch, _SCHEMA).withColumns(
        {"licenses": labels, "score": score}
    )


class _PhraseFinder:
    """Vectorised phrase search over all documents in a batch."""

    def __init__(self, words: Words, phrases: Sequence[Sequence[bytes]]):
        vocabulary = sorted({word for phrase in phrases for word in phrase})
        self._number = {word: token_id for token_id, word in enumerate(vocabulary)}
        token_ids = pc.index_in(words.array(), pa.array(vocabulary, pa.large_binary()))
        self._tokens = token_ids.fill_null(-1).to_numpy()
        self._counts = np.bincount(self._tokens + 1, minlength=len(vocabulary) + 1)[1:]
        self._bounds = words.bounds

    def at_most(self, phrase: Sequence[bytes]) -> int:
        """Return an upper bound on the phrase's occurrences: the count of its rarest word."""
        return min(self._counts[self._number[word]] for word in phrase)

    def places(self, phrase: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and in-document word offset of each occurrence of the phrase."""
        token_ids = [self._number[word] for word in phrase]
        rarest_offset = np.argmin(self._counts[token_ids])
        hits = np.flatnonzero(self._tokens == token_ids[rarest_offset])
        doc_indices = np.searchsorted(self._bounds, hits, "right") - 1
        starts = hits - rarest_offset
        mask = (starts >= self._bounds[doc_indices]) & (
            starts + len(phrase) <= self._bounds[doc_indices + 1]
        )
        for offset, token_id in enumerate(token_ids):
            doc_indices = doc_indices[mask]
            starts = starts[mask]
            mask = self._tokens[starts + offset] == token_id
        return doc_indices[mask], (starts - self._bounds[doc_indices])[mask]


def _find_template_matches(
    words: Words, finder: _PhraseFinder, automaton: Automaton
) -> Iterator[tuple[int, int, int]]:
    """Yield matches, scanning only around the rarest mandatory phrase, which every match contains."""
    anchor = min(automaton.mandatory, key=finder.at_most)
    if not finder.at_most(anchor):
        return
    windows_by_doc = defaultdict(list)
    for doc_index, start in zip(*finder.places(anchor)):
        windows_by_doc[doc_index].append(
            (max(0, start - automaton.longest), start + automaton.longest)
        )
    for doc_index, windows in windows_by_doc.items():
        doc_words = words.array()[words.bounds[doc_index] : words.bounds[doc_index + 1]]
        for window_start, window_end in _merge_ranges(windows):
            for start, end in automaton.matches(
                doc_words[window_start:window_end].to_pylist()
            ):
                yield doc_index, window_start + start, window_start + end


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _span_sort_key(place: tuple[str, int, int]) -> tuple[int, int, str]:
    label, start, end = place
    return start, end, label
