"""Iterative numerical routines that Spark SQL cannot express, run on Arrow batches within tasks.

Each kernel estimates the parameters of the given models, vectorised across rows. Spark builds the
series, generates the candidate models, selects the best ones, and computes their forecasts and scores.
"""
