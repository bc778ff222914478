"""Operators that prepare text for training language models: clean, deduplicate,
decontaminate, filter, format and pack a corpus on Spark."""
