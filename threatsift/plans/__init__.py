"""Job entry points. Each takes `(spark, data_dir)` plus keyword options and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a temporary directory that exists
for the lifetime of the Spark application. Run any job with `python -m threatsift`.
"""
