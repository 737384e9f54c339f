"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out) and, at its end, the query that applies it to the tables of a data folder:

* ``mixing``: mix sources to target weights
* ``line_dedup``: drop lines that repeat across documents
* ``token_files``: token ids as flat binary files
* ``pseudonyms``: replace personal numbers and dates by keyed pseudonyms
* ``near_duplicates``: join documents with similar word n-grams
* ``quality``: learned quality score
* ``decontamination``: find and remove benchmark passages
* ``neighbours``: approximate nearest neighbours of vectors
* ``main_text``: main text of web pages
* ``passage_dedup``: drop passages that repeat, exactly or nearly, across documents
* ``phrases``: phrases whose words belong together
* ``divergence``: how far the sources of a language differ in their words
* ``sharding``: shards of even size that few documents leave when shards are added
"""
