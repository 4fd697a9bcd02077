"""Risk models: feature preprocessing, gradient-boosted tree training, persistence, scoring and evaluation."""
