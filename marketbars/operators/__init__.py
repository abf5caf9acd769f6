"""DataFrame-to-DataFrame analyses and repairs over bar tables.

Every operator takes and returns lazy DataFrames; none collects to the driver.
"""
