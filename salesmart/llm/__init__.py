"""Preparing text corpora for language-model training, as Spark jobs.

Ten independent operators over tables of documents (``doc_id``, ``text``,
``source`` ...) and conversations, and one query per operator in
:mod:`salesmart.llm.queries`.
"""
