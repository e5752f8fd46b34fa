"""Model, metric, explanation, drift and fairness operators."""
