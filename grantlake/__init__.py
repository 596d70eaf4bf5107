"""A Spark data lake for research awards: landing, bronze, silver and gold layers, plus reports."""

__version__ = "1.0.0"
