"""Neighbour searches with few or shifted targets, and tests of constant genes, on rows made up here."""

from __future__ import annotations

import numpy as np

from helixframe.operators import annotation_models


def test_a_class_without_a_shared_gene_can_win(spark):
    norm = spark.createDataFrame([(1, "c", "g1", 1.0)], "dataset_id long, observation_id string, gene_id string, value double")
    weights = spark.createDataFrame([("m", "x", "g1", -5.0), ("m", "y", "g2", 1.0)], "model string, class string, gene_id string, weight double")
    biases = spark.createDataFrame([("m", "x", 0.0), ("m", "y", -1.0)], "model string, class string, bias double")
    assert annotation_models.score_cells(norm, weights, biases).first().predicted == "y"
