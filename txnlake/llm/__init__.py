"""Text operators for preparing language-model training data on Spark.

Every operator takes a DataFrame or Column and returns one; nothing else in
txnlake imports this subpackage.
"""
