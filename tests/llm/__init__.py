"""Tests for the LLM training data preprocessing operators. All test text is synthetic."""
