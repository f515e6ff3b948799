"""Preparing text corpora for language-model training: scoring, filtering, deduplication, mixing, packing.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables of a folder.  Tokens are runs of bytes between ASCII white
space, so texts are handled as UTF-8 bytes and never decoded just to be split.
"""
