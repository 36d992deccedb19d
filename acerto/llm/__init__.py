"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on document tables (``doc_id``, ``text`` and
further columns) or web pages, and a ``*_job(spark, folder)`` function that
applies it to the tables of a folder.
"""
