"""bugsift: bug-report analytics on Spark.

Loads bug-tracker exports, reduces report text to its technical vocabulary,
scores terms, finds topics and frequent terms, clusters related reports,
matches summary lines to templates and routes new reports to a cluster and a
likely assignee, in batch or from a stream.
"""

__version__ = "0.1.0"
