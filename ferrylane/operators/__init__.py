"""Generic DataFrame operators for migrations, independent of the shop's data model.

Keys may be heavily skewed. Groups are therefore reduced with aggregates that support map-side
partial aggregation rather than with window functions, and the results are joined back to the rows
so that Spark can split skewed partitions.
"""
