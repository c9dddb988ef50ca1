"""cadlake: a Spark-native pipeline for monthly business-register dumps.

Raw register lines are decoded, split into positional fields, cleaned and
filtered into Silver (active establishments with a target activity code),
enriched with official municipality codes into Gold, reduced to one row per
company and published with summaries, diagnostics and quality gates. Every
step is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.
"""

__version__ = "0.1.0"
