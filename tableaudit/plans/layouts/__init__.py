"""Partitioned, bucketed and sorted copies of a store, and the jobs that benefit most from them."""
