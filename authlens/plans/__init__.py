"""Jobs: each reads tables from a folder, runs the operators on Spark and
returns a DataFrame.  The flagged attempt table is built once per input and
reused by every report."""
