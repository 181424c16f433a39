"""metaharvest: harvest and analyse OAI-PMH library and archive metadata on Spark.

Subpackages:

* ``functions`` -- column functions: datestamp parsing, XML payload parsing,
  ISBN checks and term normalisation.
* ``sources`` -- readers for landed protocol response pages and the record
  change feed, and the HTTP page fetcher.
* ``operators`` -- record filters, joins, aggregates, token chains,
  sketches and graph jobs.
* ``plans`` -- end-to-end jobs: harvesting, catalogue refresh and the
  analytics reports.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
