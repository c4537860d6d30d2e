"""Tests for the PII detector on held-out examples. All personal data here is synthetic."""

import dataclasses
import hashlib
import re

import numpy as np
import pytest

from microtome.llm.pii.candidates import KINDS
from microtome.llm.pii.examples import generate_synthetic_examples
from microtome.llm.pii.redaction import find_personal_data, redact_personal_data
from microtome.llm.tables import read_corpus


def test_recall_precision_and_calibration_on_held_out_examples(
    spark, detector, sample_corpus
):
    held_out = generate_synthetic_examples(
        read_corpus(spark, sample_corpus), n_examples=3000, seed=7
    )
    zero_threshold_detector = dataclasses.replace(
        detector, thresholds=dict.fromkeys(KINDS, 0.0)
    )
    n_true_spans, predictions = 0, []
    for row in find_personal_data(held_out, zero_threshold_detector).collect():
        true_spans = set(map(tuple, row.spans))
        n_true_spans += len(true_spans)
        for span in row.personal_data:
            meets_threshold = span.probability >= detector.thresholds[span.kind]
            predictions.append(
                (
                    span[:3] in true_spans,
                    span.probability,
                    meets_threshold,
                    span.certain,
                )
            )
    is_pii, probability, is_flagged, is_certain = map(np.array, zip(*predictions))
    assert (is_pii & is_flagged).sum() >= 0.95 * n_true_spans
    assert is_pii[is_flagged & ~is_certain].mean() >= 0.95
    assert ((probability - is_pii)[~is_certain] ** 2).mean() < 0.03


def test_redaction_plan_has_no_python_udf_or_shuffle(
    spark, detector, sample_corpus, capsys
):
    redact_personal_data(read_corpus(spark, sample_corpus), detector).explain(
        "formatted"
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.M)
    assert set(plan_nodes) == {"Scan", "ColumnarToRow", "Project"}
