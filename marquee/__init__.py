"""Spark jobs for a movie catalogue kept as tab-separated text.

Two batch jobs summarise the catalogue per release era and original language:
job 1 gives the mean year and the vote and revenue ranges, job 2 the mean and
population deviation of title length. The subpackages hold their parts:
``functions`` (column functions), ``sources`` (reading and writing),
``operators`` (DataFrame operations), ``plans`` (the jobs end to end and the
ready-made queries) and ``streaming`` (the continuous versions).
"""
