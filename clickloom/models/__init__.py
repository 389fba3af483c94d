"""Model training and inference.

Tree and linear models use MLlib. For algorithms that MLlib lacks, Spark partitions the data by user or token
and aggregates the results, while each task runs the computation for its partition in NumPy.
"""
