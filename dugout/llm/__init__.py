"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames.  ``queries`` applies them to whole tables with their
production parameters.  Nothing outside this subpackage imports it.
"""
