"""Operators for preparing language-model training data from text tables.

Every operator takes and returns DataFrames, reads whole texts, and keeps its
working set per task bounded.  The ``run_*`` functions apply an operator to the
tables of a folder with production parameters.
"""
