"""Operators that prepare text for language-model training: quality and
toxicity scoring, language identification, personal-data spans, near-duplicate
groups, neighbour search, tokenisation, token attribution and packing.

Every operator takes and returns DataFrames.  Nothing else in the library
imports this subpackage."""
