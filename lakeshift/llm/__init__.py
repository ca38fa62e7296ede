"""Corpus preparation for language-model training: cleaning, deduplication and packing.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others
are ignored or passed through) and returns a DataFrame.  Texts are processed
whole.  Work inside a task runs on Arrow batches with numpy; Spark shuffles what
has to meet across documents.
"""
