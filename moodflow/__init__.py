"""moodflow: sentiment analytics over short posts, built on Spark DataFrames.

The package labels posts Positive, Negative or Neutral with a word-score
lexicon or a Naive Bayes model trained on Spark, and reports on the labels.

Layout:

* ``functions`` -- column expressions (text cleaning, tokens, matching, UTC days).
* ``sources``   -- readers and writers for tables, CSV archives, corpora and feeds.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables, ``job(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over landed feed files.
"""

__version__ = "0.1.0"
