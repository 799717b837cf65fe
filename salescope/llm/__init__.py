"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
and the jobs that apply it to a dataset folder as functions of
``(spark, data_dir)``:

- ``quality``: rejects text unlike its language, by histogram divergence;
- ``line_dedup``: deletes repeated runs of lines;
- ``near_duplicates``: groups near copies of documents;
- ``decontaminate``: finds benchmark passages in documents;
- ``packing``: packs tokenised documents into training sequences;
- ``warc``: writes web archives and reads them in chunks;
- ``main_text``: extracts the article from web pages;
- ``token_spans``: attributes tokens to sections of a document;
- ``secrets``: finds credentials and high-entropy strings;
- ``conversations``: keeps maximal chat logs and renders them;
- ``simhash``: groups documents whose 64-bit fingerprints nearly agree;
- ``turn_repair``: repairs damaged chat logs at the least cost;
- ``whitening``: makes the coordinates of embeddings uncorrelated.

Python functions that run in tasks are pickled by reference, so executors need
this package on their path (``spark-submit --py-files``).
"""
