"""DataFrame-in, DataFrame-out query building blocks.

Operators take the ratings feed and the catalogue as DataFrames with the
columns of :mod:`cinemetrics.schemas` and return lazy DataFrames; none of them
collects data to the driver.
"""
