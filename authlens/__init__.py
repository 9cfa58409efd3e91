"""authlens: audit and analyse card-payment authorisation attempts on Spark.

The library turns a raw, all-text gateway export into keyed, conformed,
enriched and flagged attempt rows, persists them once, and builds reports,
metrics and data tests on top of that table.  Every stage is a DataFrame
transformation; nothing is collected to the driver except tiny summaries
(lookup-key counts, check results).
"""

from authlens.config import Config

__all__ = ["Config"]
