"""Operators that prepare text corpora for language-model training: filtering,
deduplication, tokenisation, packing and archiving of documents."""
