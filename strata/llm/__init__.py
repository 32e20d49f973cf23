"""Corpus preparation for language-model training: cleaning, deduplication, scoring, search and encoding.

Every operator is a function over DataFrames; ``queries`` holds thin jobs that apply the operators to
whole tables.  Nothing else in the library imports this subpackage.
"""
