"""Preparing text corpora for language-model training.

Sharding, exact and near-duplicate removal, licence and benchmark matching, quality and
toxicity scoring, sampled tokenisation and web archives.  Every operator takes and returns
DataFrames; ``jobs`` applies each to the tables of a folder.
"""
