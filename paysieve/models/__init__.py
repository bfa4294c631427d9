"""Training and inference for classifiers, calibrators and the anomaly detector."""
