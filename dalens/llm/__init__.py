"""Operators that prepare text for language-model training, each on plain Spark DataFrames."""
