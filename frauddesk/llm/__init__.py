"""Preparation of text corpora for language-model training.

Operators over a table of documents: fingerprints, near-duplicate and repeated-passage removal,
language identification, quality and personal-data models, benchmark decontamination, language-model
scoring and source mixing. ``frauddesk.llm.queries`` applies each of them to a folder of tables.
"""
