"""End-to-end jobs: prepare training data, train and select, score tables of customers or requests."""
