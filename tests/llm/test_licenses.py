"""Tests for license template automata, checked against equivalent regular expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from microtome.llm.automata import Automaton, tokenize_words
from microtome.llm.license_templates import NAME_PLACEHOLDER, one_of, optional

# The copyright holder is fictitious.
ISC = """/* Copyright (c) 2020 Example Widgets
 * Permission to use, copy, modify, and/or distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS, INC. DISCLAIMS ALL WARRANTIES
 * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
 * ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
 * WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
 * ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
 * OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE. */"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def joined(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


# Template fragments over one-letter words, each paired with an equivalent regular expression.
TEMPLATE_LEAVES = st.sampled_from(
    [
        ("a", "a"),
        ("B, c", "bc"),
        (one_of("a", "b c", ""), "(?:a|bc|)"),
        (NAME_PLACEHOLDER, ".{1,24}"),
        ('<<var;name="x";original="y";match=".{0,99}">>', ".{0,24}"),
    ]
)
TEMPLATE_FRAGMENTS = st.recursive(
    TEMPLATE_LEAVES,
    lambda children: st.lists(children, max_size=3)
    .map(joined)
    .map(lambda part: (optional(part[0]), f"(?:{part[1]})?")),
    max_leaves=4,
)


@given(
    st.lists(TEMPLATE_FRAGMENTS, max_size=2),
    st.lists(TEMPLATE_FRAGMENTS, max_size=2),
    st.text("abcd", max_size=9),
)
@settings(deadline=None, derandomize=True, max_examples=400)
def test_automaton_matches_equivalent_regex(prefix, suffix, letters):
    template, pattern = joined([*prefix, ("a", "a"), *suffix])
    longest_matches = {}
    for end in range(len(letters) + 1):
        for start in reversed(range(end)):
            if re.fullmatch(pattern, letters[start:end]):
                longest_matches[end] = start, end
    assert list(Automaton(template).matches(tokenize_words(" ".join(letters)))) == list(
        longest_matches.values()
    )


@pytest.mark.parametrize(
    "template", [optional("a"), "a <<beginOptional>> b", "a <<endOptional>>"]
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError):
        Automaton(template)
