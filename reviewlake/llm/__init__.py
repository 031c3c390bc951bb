"""Preparing text collections for language-model training, one module per job."""
