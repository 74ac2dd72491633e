"""Training-data jobs over a document corpus: cleaning, de-duplication,
decontamination, scoring, tokenising and packing.

Every module holds one operator, which takes and returns DataFrames, and the
ready-to-run query that applies it to the corpus tables under a root folder.
"""
