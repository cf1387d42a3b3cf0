"""civitas: Spark jobs over a city business registry and a keyword-search corpus.

The library ranks owners, streets and business classes, clusters business locations with
k-means and profiles ownership across those clusters, and scores documents for keywords
with TF-IDF.  Every function takes and returns DataFrames, so Catalyst plans the whole job.

Sub-packages:

* ``sources``   -- readers and writers for the raw text layouts (registry, lookup, corpus,
  ownership export, text reports, saved center models).
* ``functions`` -- column expressions shared by the operators (field splitting, coordinate
  cleaning, tokenizing, term hashing, map projection).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs as ``job(spark, data_dir)`` functions over the stored tables.
* ``streaming`` -- Structured Streaming versions of the jobs that keep results current.
"""
