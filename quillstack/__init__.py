"""quillstack: Spark jobs that turn messy delimited character rosters and film
scripts into clean, keyed tables ready for analysis and modelling.

The package is organised by what a piece of code is:

- ``sources``: reading delivered files and publishing catalog tables.
- ``functions``: ``Column`` builders (text folding, free-text dates, payloads).
- ``operators``: lazy ``DataFrame -> DataFrame`` steps (cleaning, counting,
  feature lookups, batch scoring, graph components).
- ``plans``: the jobs themselves, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming variants of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
