"""Data mining tasks and their components: train/test splits, models and evaluation metrics."""
