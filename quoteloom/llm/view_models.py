"""Calibrated logistic regression models for the two views, fitted to a bounded sample of pages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from quoteloom.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from quoteloom.llm.page_views import VIEWS, View

RIDGE = 10.0
FOLDS = 4


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes a view as model features: an intercept, z-scores and in-vocabulary tags."""

    mean: np.ndarray
    scale: np.ndarray
    tags: pd.Index
    leanings: np.ndarray

    @classmethod
    def fit(cls, view: View, labels: np.ndarray) -> FeatureEncoder:
        """Fit feature scaling and tag polarities. ``labels`` covers the first pages of the view."""
        labelled = slice(view.pages.searchsorted(len(labels)))
        tag_idx, tags = pd.factorize(view.tags[labelled], size_hint=len(labels))
        is_positive = (
            np.bincount(tag_idx, (labels - labels.mean())[view.pages[labelled]]) > 0
        )
        scale = view.measures.std(axis=0) + 0.02
        polarity_masks = np.column_stack([is_positive, ~is_positive])
        return cls(view.measures.mean(axis=0), scale, pd.Index(tags), polarity_masks)

    def of(self, view: View) -> DesignMatrix:
        """Encode one row per page. Two dense columns count its positive and negative tags."""
        tag_idx = self.tags.get_indexer(view.tags)
        z_scores = ((view.measures - self.mean) / self.scale).clip(-6, 6)
        pages_by_polarity = (
            view.pages[np.append(mask, False)[tag_idx]] for mask in self.leanings.T
        )
        counts = [
            np.bincount(pages, minlength=len(z_scores)) for pages in pages_by_polarity
        ]
        dense = _add_intercept(z_scores, *3 * np.log1p(counts))
        return DesignMatrix(dense, sum(counts), tag_idx[tag_idx >= 0], len(self.tags))


@dataclass(frozen=True)
class ViewModel:
    """A single-view classifier. ``held_out`` stores out-of-fold log odds for the labelled pages."""

    inputs: FeatureEncoder
    weights: np.ndarray
    held_out: np.ndarray

    @classmethod
    def fit(cls, view: View, labels: np.ndarray, num_trusted: int) -> ViewModel:
        """Train on all ``labels``, then calibrate on the first ``num_trusted`` (Platt, 1999)."""
        encoder = FeatureEncoder.fit(view, labels[:num_trusted])
        design = encoder.of(view)
        weights = fit_logistic(design, labels, RIDGE)
        margins = _out_of_fold_margins(design, labels, num_trusted, weights)
        intercept, slope = _calibrate(labels[:num_trusted], margins)
        if slope < 0:
            # Holding pages out biases margins against their labels, so this view has no signal.
            intercept = intercept + slope * margins.mean()
            slope = 0.0
        weights = slope * weights
        weights[0] += intercept
        return cls(encoder, weights, intercept + slope * margins)

    def log_odds(self, view: View) -> np.ndarray:
        """Return the calibrated log odds of label 1 for each page."""
        return self.inputs.of(view).margins(self.weights)


@dataclass(frozen=True)
class Classifier:
    """An ensemble of both view models, weighted by how well they predict held-out labels."""

    models: Mapping[str, ViewModel]
    weights: np.ndarray

    @classmethod
    def combine(cls, models: Mapping[str, ViewModel], labels: np.ndarray) -> Classifier:
        """Fit ensemble weights for models that were calibrated on ``labels``."""
        return cls(
            models, _calibrate(labels, *(models[view].held_out for view in VIEWS))
        )

    def probabilities(self, features: pa.RecordBatch) -> np.ndarray:
        """Return the probability of label 1 for each page."""
        view_log_odds = (
            self.models[view].log_odds(View.of(features, view)) for view in VIEWS
        )
        return sigmoid(_add_intercept(*view_log_odds) @ self.weights)


def _add_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])


def _calibrate(labels: np.ndarray, *log_odds: np.ndarray) -> np.ndarray:
    return fit_logistic(
        DesignMatrix.without_tags(_add_intercept(*log_odds)), labels, ridge=1.0
    )


def _out_of_fold_margins(
    design: DesignMatrix,
    labels: np.ndarray,
    num_trusted: int,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return each trusted row's margin from the model fitted with its fold held out."""
    row_idx = np.arange(len(labels))
    margins = np.zeros(len(labels))
    for fold in range(FOLDS):
        is_held_out = (row_idx < num_trusted) & (row_idx % FOLDS == fold)
        weights = fit_logistic(
            design, labels, RIDGE, is_used=~is_held_out, start=initial_weights
        )
        margins[is_held_out] = design.margins(weights)[is_held_out]
    return margins[:num_trusted]
