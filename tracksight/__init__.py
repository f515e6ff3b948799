"""tracksight: issue-tracker analytics on Spark.

Landed tracker data (issues with their change histories and comments, users,
projects and raw API pages) is turned into keyed raw tables, staging relations,
a star schema of five marts, dashboard reports, data-quality checks and
freshness monitoring.  Every step is a DataFrame -> DataFrame function built
from built-in Spark SQL expressions, so Catalyst plans and Spark distributes
the work; the jobs in ``tracksight.plans`` and ``tracksight.streaming`` write
the results to a warehouse folder.
"""

from tracksight.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
