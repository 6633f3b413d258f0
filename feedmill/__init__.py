"""feedmill: Spark jobs for landed text, order files and a social-media status feed.

Subpackages:

* ``functions``: column expressions (tokenizing, lenient numbers, UTC hours, sampling)
* ``sources``: readers and writers (stored tables, the feed parser, text and TSV files,
  versioned snapshot tables)
* ``operators``: DataFrame-to-DataFrame transformations (word counts, order totals,
  feed reports, entity lists, graph analytics, keyed-table upserts)
* ``plans``: whole jobs over a folder of input tables
* ``streaming``: Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
