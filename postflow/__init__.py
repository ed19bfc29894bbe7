"""postflow: Spark-native analytics for streams and tables of social-media posts.

The library filters posts by tracked phrases, labels their sentiment from a word
lexicon, derives author, time and hashtag fields, encodes and parses topic
messages (JSON by default, the legacy comma-space layout on request), lands them
in checkpointed file tables, and builds hashtag tables and reports.  Every
transform is a ``DataFrame -> DataFrame`` function that works on batch and on
Structured Streaming input alike.

Layout:

* ``postflow.functions``  column expressions (tokens, sentences, tags, UTC time parts)
* ``postflow.operators``  DataFrame operators built from those expressions
* ``postflow.sources``    readers, writers and catalog tables
* ``postflow.streaming``  long-running streaming jobs
* ``postflow.plans``      complete jobs and reports over a folder of tables
"""

__version__ = "0.1.0"
