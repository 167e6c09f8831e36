"""Machine learning models trained on the feature table and on tracks."""
