"""Tests for the containment search used in decontamination."""

import pytest
from microtome.llm.decontamination import LeakSearchConfig


def test_rejects_config_with_too_few_hashes():
    assert LeakSearchConfig().min_votes() > 1
    with pytest.raises(ValueError, match="too few"):
        LeakSearchConfig(n_hashes=8).min_votes()
