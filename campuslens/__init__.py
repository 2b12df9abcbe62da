"""campuslens: Spark jobs for higher-education admissions and graduate-employment data.

The package cleans landed CSV lines, resolves institutions and programmes, loads a
six-table warehouse and answers the analytical questions asked of it, all as
DataFrame plans built from Spark's own functions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
