"""Operators for preparing language-model training data: clean, de-duplicate, score and tokenise text."""
