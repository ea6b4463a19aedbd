"""Dashboard jobs: each reads the case tables under a root folder and returns a DataFrame.

Each job ``name(spark, root)`` reads the tables under ``root``; most also have a
``name_of(frame, ...)`` form that transforms DataFrames a caller already holds
(the request jobs work from a prepared ``RequestFacts``).
"""
