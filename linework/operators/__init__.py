"""Analytic operators, each a DataFrame-to-DataFrame function built from Spark built-ins."""
