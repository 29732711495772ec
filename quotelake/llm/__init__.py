"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames: toxicity and quality
scoring, language identification, line and document de-duplication, document
fingerprints, embedding de-duplication, tokenising, packing and chat
formatting. ``queries`` applies them to a folder of tables.

Operators read only the columns they name, so further columns of their input,
whatever they are called, do no harm.
"""
