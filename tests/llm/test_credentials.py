"""Tests for secret detection by token efficiency. All keys and digests here are fake."""

import base64
import random
import string
import uuid

import pytest

from microtome.llm.credentials import find_secrets
from microtome.llm.tables import read_corpus
from microtome.llm.vocabulary import read_ranks

FAKE_API_KEY = "q7Xv2LmZ9pKd4RtW8yBn3HcF"


def test_prose_is_not_flagged_as_random_strings(spark, sample_corpus):
    results = find_secrets(read_corpus(spark, sample_corpus))
    assert results.filter("array_contains(secrets.kind, 'random')").isEmpty()


def test_read_ranks_rejects_incomplete_or_unconfigured_vocabulary(
    tmp_path, monkeypatch
):
    (tmp_path / "short").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks some single bytes"):
        read_ranks(str(tmp_path / "short"), "unused")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_ranks(None, "any")
