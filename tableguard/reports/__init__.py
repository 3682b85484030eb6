"""Built-in reports. Each takes a SparkSession and the input table directory and returns a DataFrame.

``sql/<report>.sql`` is a DuckDB reference implementation that is not designed to scale. The tests validate each
report against it.
"""
