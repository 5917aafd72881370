"""The jobs, one module per domain.

Each module offers pure transforms (DataFrame in, DataFrame out) and ``*_job``
functions that read a folder of input tables, write the job's outputs to an output
folder (a fresh scratch folder when none is given) and return the result as a DataFrame.
"""
