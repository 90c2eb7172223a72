"""Analysis queries. Each takes a SparkSession and a source and returns a DataFrame.

Unless documented otherwise, analyses follow standard SQL semantics: joins are inner, null join keys
never match, duplicate rows or keys fan out in joins, strings are compared exactly and nulls form
their own group. Where possible, ``sql/<name>.sql`` contains the equivalent SQL query.
"""
