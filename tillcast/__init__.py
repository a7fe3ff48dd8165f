"""Monthly demand forecasting on Spark for entire catalogues, from raw point-of-sale records to a plan."""

__version__ = "0.1.0"
