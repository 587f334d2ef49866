"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator with a general interface on DataFrames, and a
``*_job(spark, source_dir)`` that applies it to the tables of a folder:

- ``neighbours``: exact top-k search by inner product over Voronoi cells
- ``simhash``: near-duplicate groups of documents by fingerprint distance
- ``url_rules``: allow and block rules for addresses in a Bloom filter cascade
- ``token_files``: token-id matrices in binary files, packed best-fit-decreasing
- ``packing``: online best-fit packing of token sequences
- ``contamination``: finding and removing benchmark passages
- ``chat``: conversations formatted by a template, with loss flags
- ``archives``: Zstandard web archives, written and read
- ``likelihood``: document scores from a masked window network
- ``language``: language identification from text, declarations and hosts
"""
