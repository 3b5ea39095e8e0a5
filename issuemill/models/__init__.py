"""Machine learning models: training with MLlib, inference, evaluation and persistence."""
