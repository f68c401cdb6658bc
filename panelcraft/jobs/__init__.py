"""Runnable jobs: each takes a SparkSession and the folder holding the delivered
tables (ret_sample, ret_feed, mkt_ind, char_lists as Parquet) and returns a DataFrame."""
