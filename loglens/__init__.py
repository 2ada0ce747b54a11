"""loglens: access-log and corpus analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames and builds a lazy logical plan;
nothing creates a session or collects data to the driver.
"""

__version__ = "0.1.0"
