"""DuckDB SQL stating what the jobs return, used as tests of the jobs.

Each constant is one statement over the input tables registered as views
under their own names.  Point-in-polygon tests here are brute force: every
point is checked against every polygon whose bounding box holds it, by
counting ray crossings with DuckDB list lambdas, independently of the grid
cells the Spark jobs use.
"""
