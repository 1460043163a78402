"""Operators that prepare text and vector corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to whole tables with production parameters.
"""
