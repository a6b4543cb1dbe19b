"""Statistical models of the catalogue.

All row-level processing runs in Spark. Only sums and coefficients, whose size is independent of
the number of tracks, are collected to the driver.
"""
