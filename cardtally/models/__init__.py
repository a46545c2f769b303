"""Machine learning models: feature engineering, training, persistence and scoring."""
